"""Volume drift detection between consecutive nightly deliveries.

A full refresh overwrites all data, so a truncated export causes data loss even if all of its lines are valid.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lag, lit

from cupel.functions.numbers import safe_ratio
from cupel.schemas import EXTRACT_NAMES
from cupel.sources.archive import filter_data_lines
from cupel.sources.extracts import validate_lines


def detect_volume_drift(archive_df: DataFrame, threshold_percent: int) -> DataFrame:
    """Count valid and invalid lines per delivery and extract, and compare valid counts with the previous delivery.

    An extract is `suspicious` if it has no valid lines, or if their count changed by more than `threshold_percent`.
    """
    keys = ["delivery_date", "extract_name"]
    valid_count = col("good_lines")
    previous_count = col("previous_good_lines")
    counts_df = (
        validate_lines(filter_data_lines(archive_df))
        .groupBy(*keys)
        .agg(
            (count("*") - count("reason")).alias("good_lines"),
            count("reason").alias("bad_lines"),
        )
    )
    extract_names = explode(lit(list(EXTRACT_NAMES.values())))
    expected_df = (
        archive_df.select("delivery_date")
        .distinct()
        .withColumn("extract_name", extract_names)
    )
    delivery_window = Window.partitionBy("extract_name").orderBy("delivery_date")
    exceeds_threshold = (
        F.abs(valid_count - previous_count) * 100 > previous_count * threshold_percent
    )
    return (
        expected_df.join(counts_df, keys, "left")
        .fillna(0)
        .withColumn("previous_good_lines", lag(valid_count).over(delivery_window))
        .withColumn("growth", safe_ratio(valid_count - previous_count, previous_count))
        .withColumn(
            "suspicious", (valid_count == 0) | coalesce(exceeds_threshold, lit(False))
        )
    )
