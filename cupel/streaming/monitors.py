"""Daily metrics over a stream of raw sales lines. Late-arriving lines update the totals for their order date.

The metrics are additive and have only a few rows per day, so the sink table is the only state they need.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from cupel.functions.dates import date_from_number
from cupel.functions.faults import is_implausible_date_number
from cupel.functions.numbers import sum_or_zero
from cupel.plans.gold import DimensionLookup, build_sales_lines, weighted_sum
from cupel.plans.silver import clean_sales
from cupel.quality.checks import has_invalid_sales_amounts, has_misordered_sales_dates
from cupel.schemas import BIGINT, DATE, SALES_DATE_COLUMNS, TEXT, make_schema
from cupel.sources.tables import Table
from cupel.streaming.sinks import merge_batch_totals

CATEGORY_SALES_SCHEMA = make_schema(
    order_date=DATE,
    category=TEXT,
    line_count=BIGINT,
    sales_amount=BIGINT,
    quantity=BIGINT,
)
QUALITY_COUNTS_SCHEMA = make_schema(
    order_date=DATE,
    line_count=BIGINT,
    bad_dates=BIGINT,
    bad_date_order=BIGINT,
    bad_amounts=BIGINT,
    faulty_lines=BIGINT,
)


def track_category_sales(
    raw_sales_df: DataFrame, category_lookup: DimensionLookup, table: Table
) -> DataStreamWriter:
    """Maintain line count, sales and quantity per order date and category, as resolved by `category_lookup`.

    The join runs per micro-batch so that skewed product keys can be split, which a stream-static join can't do.
    """
    keys = ["order_date", "category"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = (
            category_lookup.attach(build_sales_lines(clean_sales(batch_df)))
            .groupBy(*keys)
            .agg(
                sum_or_zero("copies").alias("line_count"),
                weighted_sum("sales_amount").alias("sales_amount"),
                weighted_sum("quantity").alias("quantity"),
            )
        )
        merge_batch_totals(table, totals_df, keys, batch_id)

    return raw_sales_df.writeStream.foreachBatch(write_batch)


def track_quality_counts(raw_sales_df: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain counts per order date of the lines that fail each bronze quality check, and of those that fail any."""
    violations = {
        "bad_dates": reduce(
            or_, (is_implausible_date_number(col(name)) for name in SALES_DATE_COLUMNS)
        ),
        "bad_date_order": has_misordered_sales_dates(),
        "bad_amounts": has_invalid_sales_amounts(),
    }
    violations["faulty_lines"] = reduce(or_, violations.values())
    counts = [
        count("*").alias("line_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    ]
    order_date = date_from_number(col("sls_order_dt")).alias("order_date")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_totals(
            table, batch_df.groupBy(order_date).agg(*counts), ["order_date"], batch_id
        )

    return raw_sales_df.writeStream.foreachBatch(write_batch)
