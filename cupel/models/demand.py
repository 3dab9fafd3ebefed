"""Forecast monthly units per category using a linear trend with multiplicative monthly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    mean,
    pmod,
    sequence,
    when,
)

from cupel.functions.dates import date_literal, month_number, truncate_to_month
from cupel.functions.numbers import safe_ratio
from cupel.plans.gold import StarSchema, join_dimensions, weighted_sum
from cupel.sources.scratch import materialize

# Half-life of the exponential decay on observation weights. Mistyped years such as 1899 get negligible weight.
HALF_LIFE_MONTHS = 24


def aggregate_monthly_units(star: StarSchema) -> DataFrame:
    """Sum the `units` sold per non-null `category` and `order_month`, excluding returns and null quantities."""
    order_lines = star.lines().filter(
        col("order_date").isNotNull() & (col("quantity") > 0)
    )
    facts = join_dimensions(order_lines, *star.links("category")).dropna(
        subset="category"
    )
    grouped = facts.groupBy(
        "category", truncate_to_month("order_date").alias("order_month")
    )
    return materialize(grouped.agg(weighted_sum("quantity").alias("units")))


def forecast_units(
    monthly_units: DataFrame,
    first_month: date,
    months: int,
    half_life: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Return forecast and actual units for `months` months from `first_month`, for each category with prior sales.

    The model is fit on every month since a category's first sale, with weights that halve every `half_life` months.
    """
    start = truncate_to_month(date_literal(first_month))
    # `time` is the offset in months from the first forecast month, so it is negative for historical data.
    time = col("time")
    units = col("units")
    weight = col("weight")
    actuals = monthly_units.select(
        "category",
        "units",
        (month_number("order_month") - month_number(start)).alias("time"),
    )
    history_stats = (
        actuals.filter(time < 0)
        .groupBy("category")
        .agg(F.min(time).alias("first"), mean(units).alias("usual"))
    )
    month_spine = history_stats.withColumn(
        "time", explode(sequence("first", lit(months - 1)))
    )
    series = month_spine.join(actuals, ["category", "time"], "left").fillna(
        {"units": 0}
    )

    category_window = Window.partitionBy("category")
    season_window = Window.partitionBy("category", pmod(time, lit(12)))
    # Down-weight months until cumulative units reach the monthly mean, so an early outlier doesn't skew the fit.
    ramp_up = (
        least(F.sum(units).over(category_window.orderBy(time)) / col("usual"), lit(1.0))
        ** 2
    )
    series = series.withColumn(
        "weight", when(time < 0, ramp_up * F.pow(2, time / half_life))
    )

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return safe_ratio(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    # Center time within each calendar month so seasonality doesn't bias the slope. One year of data gives zero slope.
    series = series.withColumn("later", time - weighted_mean(time, season_window))
    sum_xy, sum_xx = (
        F.sum(weight * col("later") * value).over(category_window)
        for value in (units, col("later"))
    )
    trend = weighted_mean(units, category_window) + (
        time - weighted_mean(time, category_window)
    ) * sum_xy / greatest(sum_xx, lit(1))
    series = series.withColumn("trend", greatest(trend, lit(0.0)))

    seasonal_factor = coalesce(
        safe_ratio(
            weighted_mean(units, season_window),
            weighted_mean(col("trend"), season_window),
        ),
        lit(1.0),
    )
    return (
        series.withColumns(
            {
                "order_month": add_months(start, time),
                "forecast_units": col("trend") * seasonal_factor,
            }
        )
        .filter(time >= 0)
        .select(
            "category", "order_month", units.alias("actual_units"), "forecast_units"
        )
    )
