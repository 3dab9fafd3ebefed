"""Daily snapshots of the order backlog: lines ordered but not yet shipped.

To avoid exploding each line into one row per day, a line emits a positive delta on its first open day and a negative
delta on the day after its last. Running sums of the deltas by date produce the snapshots.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from cupel.functions.dates import date_literal
from cupel.functions.numbers import sum_or_zero
from cupel.operators.shaping import union_by_name
from cupel.plans.gold import StarSchema, weighted_sum
from cupel.sources.scratch import materialize

_BACKLOG_METRICS = ("open_lines", "open_orders", "overdue_lines", "open_amount")


def compute_daily_backlog(
    star: StarSchema, first_day: date, last_day: date
) -> DataFrame:
    """Compute open lines, open orders, overdue lines and open amount per category for each day of the period.

    A line is open from its order date until the day before it ships, and overdue after its due date. Lines with no
    order date, or shipped before it, are excluded. Each category has a row for every day, even if nothing is open.
    """
    period_start = date_literal(first_day)
    period_end_exclusive = date_literal(last_day + timedelta(days=1))
    facts = star.facts("category").filter(
        "order_date <= coalesce(shipping_date, order_date)"
    )
    open_date = greatest("order_date", period_start).alias("opens")
    close_date = least("shipping_date", period_end_exclusive).alias("closes")
    overdue_date = greatest(
        open_date, coalesce(date_add("due_date", 1), period_end_exclusive)
    ).alias("falls_due")
    intervals = facts.groupBy(
        "category", "order_number", open_date, close_date, overdue_date
    )
    intervals = materialize(
        intervals.agg(
            sum_or_zero("copies").alias("lines"),
            weighted_sum("sales_amount").alias("amount"),
        )
    )

    date_spine = explode(sequence(period_start, date_literal(last_day))).alias(
        "snapshot_date"
    )
    deltas = union_by_name(
        [
            intervals.select("category").distinct().select("category", date_spine),
            _intervals_to_deltas(
                intervals, "opens", open_lines=col("lines"), open_amount=col("amount")
            ),
            _intervals_to_deltas(intervals, "falls_due", overdue_lines=col("lines")),
            _intervals_to_deltas(
                _merge_order_intervals(intervals), "opens", open_orders=lit(1)
            ),
        ]
    )
    daily_deltas = deltas.groupBy("snapshot_date", "category").agg(
        *(sum_or_zero(name).alias(name) for name in _BACKLOG_METRICS)
    )
    cumulative_window = Window.partitionBy("category").orderBy("snapshot_date")
    period_deltas = daily_deltas.filter(
        col("snapshot_date").between(period_start, date_literal(last_day))
    )
    return period_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in _BACKLOG_METRICS}
    )


def _merge_order_intervals(intervals: DataFrame) -> DataFrame:
    """Return non-overlapping intervals covering the days on which an order has an open line in a category."""
    # Keep one interval per start date, so window partitions are bounded by the number of days, not of order lines.
    by_open_date = intervals.dropna(subset="order_number").groupBy(
        "category", "order_number", "opens"
    )
    order_window = Window.partitionBy("category", "order_number").orderBy("opens")
    previous_max_close = F.max("closes").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return by_open_date.agg(F.max("closes").alias("closes")).withColumn(
        "opens", greatest("opens", previous_max_close)
    )


def _intervals_to_deltas(
    intervals: DataFrame, start_column: str, **metrics: Column
) -> DataFrame:
    """Emit each non-empty interval's `metrics` as positive deltas at its start and negative deltas at its close."""

    def build_delta(date_column: str, sign: int) -> Column:
        signed_metrics = ((value * sign).alias(name) for name, value in metrics.items())
        return struct(col(date_column).alias("snapshot_date"), *signed_metrics)

    non_empty_intervals = intervals.filter(col(start_column) < col("closes"))
    return non_empty_intervals.select(
        "category",
        inline(array(build_delta(start_column, 1), build_delta("closes", -1))),
    )
