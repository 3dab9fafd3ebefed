"""Derive a change feed from sources that deliver only full snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, broadcast, col, count_if, explode, lag

from cupel.sources.archive import filter_data_lines
from cupel.sources.extracts import validate_lines


def find_changed_lines(archive: DataFrame) -> DataFrame:
    """Return the valid lines whose occurrence count differs between a delivery and the previous one."""
    lines = filter_data_lines(archive).join(
        broadcast(_assign_comparison_dates(archive)), "delivery_date"
    )
    is_later = col("delivery_date") == col("later_date")
    counts = lines.groupBy(col("later_date"), "extract_name", "line_text").agg(
        count_if(~is_later).alias("copies_before"),
        count_if(is_later).alias("copies_after"),
    )
    # Few lines change between nightly deliveries, so parse only the changed ones.
    changes = validate_lines(counts.filter(col("copies_before") != col("copies_after")))
    return (
        changes.filter(col("reason").isNull())
        .drop("reason")
        .withColumnRenamed("later_date", "delivery_date")
    )


def _assign_comparison_dates(archive: DataFrame) -> DataFrame:
    """Map each delivery date to the `later_date` of each comparison it is part of, giving at most two rows per day."""
    date_window = Window.orderBy("later_date")
    delivery_dates = archive.select(col("delivery_date").alias("later_date")).distinct()
    date_pairs = delivery_dates.withColumn(
        "earlier_date", lag("later_date").over(date_window)
    ).dropna()
    return date_pairs.select(
        "later_date",
        explode(array("earlier_date", "later_date")).alias("delivery_date"),
    )
