"""Approximate metrics from mergeable sketches, for when an exact result is not worth the shuffle cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    year,
)
from pyspark.sql.types import BinaryType

from cupel.functions.dates import truncate_to_month
from cupel.operators.sketches import distinct_sketch, merge_group
from cupel.schemas import BIGINT, DATE, make_schema

MONTHLY_BUYERS_SCHEMA = make_schema(
    order_month=DATE, line_count=BIGINT, buyers=BinaryType()
)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def build_monthly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Per order month, count the lines with a buyer and build a HyperLogLog sketch (a few KB) of those buyers."""
    lines = sales.dropna(subset=["sls_order_dt", "sls_cust_id"])
    partial_sketches = lines.groupBy(
        truncate_to_month("sls_order_dt").alias("order_month"), merge_group()
    ).agg(
        count("*").alias("line_count"), distinct_sketch("sls_cust_id").alias("buyers")
    )
    return partial_sketches.groupBy("order_month").agg(
        F.sum("line_count").alias("line_count"), hll_union_agg("buyers").alias("buyers")
    )


def estimate_active_buyers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing-twelve-month distinct buyers using only the monthly sketches."""
    exploded = monthly_sketches.withColumn(
        "months_later", explode(sequence(lit(0), lit(11)))
    )
    is_same_month = col("months_later") == 0
    return (
        exploded.groupBy(add_months("order_month", "months_later").alias("order_month"))
        .agg(
            F.sum(when(is_same_month, col("line_count"))).alias("line_count"),
            hll_sketch_estimate(
                hll_union_agg(when(is_same_month, col("buyers")))
            ).alias("month_customers"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias(
                "trailing_year_customers"
            ),
        )
        .dropna(subset="line_count")
    )


def estimate_order_value_quantiles(
    sales: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate the given order value percentiles per year. An order is assigned to the year of its earliest line.

    The sketch stores doubles, so values above 2 ** 53 are rounded to the nearest double.
    """
    orders = (
        sales.dropna(subset="sls_ord_num")
        .groupBy("sls_ord_num")
        .agg(
            F.sum("sls_sales").alias("value"),
            year(F.min("sls_order_dt")).alias("order_year"),
        )
        .dropna(subset="value")
    )
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    yearly_quantiles = orders.groupBy("order_year").agg(
        count("*").alias("orders"),
        lit(list(percents)).alias("percent"),
        quantiles.alias("order_value"),
    )
    exploded = yearly_quantiles.select(
        "order_year", "orders", inline(arrays_zip("percent", "order_value"))
    )
    return exploded.select("order_year", "percent", "orders", "order_value")
