"""Sales reports by time period and segment."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    flatten,
    inline,
    isnull,
    lit,
    month,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from cupel.functions.dates import age_in_years, month_number, truncate_to_month
from cupel.functions.numbers import safe_ratio, sum_or_zero
from cupel.operators.quantiles import compute_percentiles
from cupel.operators.shaping import merge_by_key, union_by_name
from cupel.plans.gold import StarSchema, join_dimensions, weighted_sum
from cupel.sources.scratch import materialize

CUBE_DIMENSIONS = ("order_year", "category", "country")


def compute_kpis(star: StarSchema) -> DataFrame:
    """Compute the overall sales KPIs as a single row."""
    products, customers = star.links()
    lines = star.lines()
    priced_line_count = F.sum(when(col("price").isNotNull(), col("copies")))
    totals = join_dimensions(lines, products, customers).agg(
        sum_or_zero("copies").alias("line_count"),
        weighted_sum("sales_amount").alias("total_sales"),
        weighted_sum("quantity").alias("total_quantity"),
        safe_ratio(weighted_sum("price"), priced_line_count).alias("average_price"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    distinct_keys = _distinct_values_by_group(
        lines, ["order_number", "buyer", "sold_product"]
    )
    kpi_dfs = [
        totals,
        distinct_keys.agg(count("order_number").alias("orders")),
        customers.count_reached(distinct_keys, "buying_customers"),
        products.count_reached(distinct_keys, "sold_products"),
        customers.count_all("customers"),
        products.count_all("products"),
    ]
    return merge_by_key(kpi_dfs, [])


def compute_monthly_trend(star: StarSchema) -> DataFrame:
    """Compute monthly sales, orders and customers, with year-to-date sales and year-over-year growth."""
    products, customers = star.links()
    lines = (
        star.lines()
        .withColumn("order_month", truncate_to_month("order_date"))
        .dropna(subset="order_month")
    )
    facts = join_dimensions(lines, products, customers)
    distinct_keys = _distinct_values_by_group(
        lines, ["order_number", "buyer"], "order_month"
    )
    monthly_totals = merge_by_key(
        [
            facts.groupBy("order_month").agg(
                weighted_sum("sales_amount").alias("sales_amount")
            ),
            distinct_keys.groupBy("order_month").agg(
                count("order_number").alias("orders")
            ),
            customers.count_reached(distinct_keys, "customers", "order_month"),
        ],
        ["order_month"],
    ).fillna({"customers": 0})
    ytd_window = Window.partitionBy(year("order_month")).orderBy("order_month")
    previous_year_window = (
        Window.partitionBy(month("order_month"))
        .orderBy(month_number("order_month"))
        .rangeBetween(-12, -12)
    )
    previous_year_sales = col("previous_year_sales")
    return monthly_totals.withColumns(
        {
            "year_to_date": F.sum("sales_amount").over(ytd_window),
            "previous_year_sales": F.sum("sales_amount").over(previous_year_window),
        }
    ).withColumn(
        "growth",
        safe_ratio(col("sales_amount") - previous_year_sales, previous_year_sales),
    )


def build_sales_cube(star: StarSchema) -> DataFrame:
    """Aggregate sales by year, category and country with all subtotals.

    `rolled_up` is a grouping ID that distinguishes subtotal nulls from nulls in the data. Its bits 4, 2 and 1 are
    set when year, category and country, respectively, are rolled up.
    """
    facts = star.facts("category", "country").withColumn(
        "order_year", year("order_date")
    )
    measures = {
        "line_count": sum_or_zero("copies"),
        **{name: weighted_sum(name) for name in ("sales_amount", "quantity")},
    }
    by_order = facts.groupBy("order_number", *CUBE_DIMENSIONS).agg(
        *(value.alias(name) for name, value in measures.items())
    )
    by_order = materialize(by_order)
    cell = struct(*CUBE_DIMENSIONS)
    cell_totals = by_order.groupBy(*CUBE_DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    # A distinct count under CUBE would shuffle every line eight times. Instead, count orders by the set of cube
    # cells they appear in, which is never larger than the report, and roll up only those sets.
    order_counts = (
        by_order.dropna(subset="order_number")
        .groupBy("order_number")
        .agg(sort_array(collect_set(cell)).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias("orders"))
    )
    measure_columns = (*measures, "orders")
    return (
        union_by_name([cell_totals.withColumn("cells", array(cell)), order_counts])
        .select(*measure_columns, inline(_cube_groups_for_cells(col("cells"))))
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*(sum_or_zero(name).alias(name) for name in measure_columns))
    )


def _distinct_values_by_group(
    lines: DataFrame, columns: Sequence[str], *group_by: str
) -> DataFrame:
    """Return each column's distinct values per group in one scan. Each row populates only one of the `columns`."""
    sparse_structs = [
        struct(*(when(lit(name == target), col(name)).alias(name) for name in columns))
        for target in columns
    ]
    return materialize(
        lines.select(*group_by, inline(array(*sparse_structs))).distinct()
    )


def _cube_groups_for_cells(cells: Column) -> Column:
    """Return the distinct cube groups, including subtotals, that contain any of the `cells`."""

    def expand_grouping_sets(cell: Column) -> Column:
        choices = [
            (cell[dimension].alias(dimension), lit(None).alias(dimension))
            for dimension in CUBE_DIMENSIONS
        ]
        grouping_sets = enumerate(itertools.product(*choices))
        return array(
            *(
                struct(lit(grouping_id).alias("rolled_up"), *values)
                for grouping_id, values in grouping_sets
            )
        )

    return array_distinct(flatten(transform(cells, expand_grouping_sets)))


def aggregate_by_demographics(star: StarSchema) -> DataFrame:
    """Aggregate sales to known customers by ten-year age band at order time, gender, marital status and product line."""
    facts = star.facts(
        "customer_key", "birthdate", "gender", "marital_status", "product_line"
    )
    age = age_in_years(col("birthdate"), col("order_date"))
    return (
        facts.dropna(subset="customer_key")
        .groupBy(
            (age - age % 10).alias("age_decade"),
            "gender",
            "marital_status",
            "product_line",
        )
        .agg(
            sum_or_zero("copies").alias("line_count"),
            count_distinct("customer_key").alias("customers"),
            weighted_sum("sales_amount").alias("sales_amount"),
        )
    )


def summarize_shipping_times(star: StarSchema) -> DataFrame:
    """Summarize unshipped lines, late shipments and lead time in days per order month and country.

    A line shipped before its order date has an invalid date and is excluded from the lead time statistics.
    """

    def count_lines_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("copies")))

    group_columns = ["order_month", "country"]
    days = col("days")
    line_count = col("lines")
    lead_time = datediff("shipping_date", "order_date")
    histogram = materialize(
        star.facts("country")
        .dropna(subset="order_date")
        .withColumns(
            {
                "order_month": truncate_to_month("order_date"),
                "days": when(lead_time >= 0, lead_time),
            }
        )
        .groupBy(*group_columns, days)
        .agg(
            sum_or_zero("copies").alias("lines"),
            count_lines_where(isnull("shipping_date")).alias("unshipped"),
            count_lines_where(col("shipping_date") > col("due_date")).alias(
                "shipped_after_due"
            ),
        )
    )
    summary = histogram.groupBy(*group_columns).agg(
        F.sum(line_count).alias("line_count"),
        F.sum("unshipped").alias("unshipped"),
        F.sum("shipped_after_due").alias("shipped_after_due"),
        safe_ratio(
            F.sum(days * line_count), F.sum(when(days.isNotNull(), line_count))
        ).alias("mean_days"),
    )
    percentiles = compute_percentiles(
        histogram.dropna(subset="days"),
        group_columns,
        "days",
        "lines",
        {"median_days": 50, "p95_days": 95},
    )
    return merge_by_key([summary, percentiles], group_columns)
