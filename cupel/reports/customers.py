"""Customer reports: purchase summaries, cohort retention and RFM scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    pmod,
    when,
    xxhash64,
)

from cupel.functions.dates import date_literal, month_number, truncate_to_month
from cupel.functions.numbers import safe_ratio, sum_or_zero, integer_divide
from cupel.operators.joins import lookup_join
from cupel.operators.ordering import add_running_total
from cupel.operators.shaping import repartition_for_fanout, union_by_name
from cupel.operators.skew import HotKeys
from cupel.plans.gold import StarSchema
from cupel.sources.scratch import materialize

MAX_RFM_SCORE = 5


def summarize_customers(star: StarSchema) -> DataFrame:
    """Summarize orders, products, sales and first and last order dates per customer, including those with no orders."""
    products, customers = star.links(
        "product_key", "customer_key", "customer_id", "country"
    )
    lines, buyer = star.lines(), col("buyer")
    hot_keys = HotKeys.find(lines, buyer)
    line_count = lines.count()

    def count_distinct_salted(
        df: DataFrame, value_column: str, output_column: str, *extra_aggs: Column
    ) -> DataFrame:
        # Repartition first: map-side aggregation would hold all distinct values of an input split, however large.
        # Equal values get the same salt, so a buyer's per-salt distinct counts can be summed.
        salted = df.withColumn(
            "slice", pmod(xxhash64(value_column), hot_keys.slices(buyer))
        )
        grouped = repartition_for_fanout(
            salted, "buyer", "slice", held_rows=line_count
        ).groupBy("buyer", "slice")
        return grouped.agg(
            count_distinct(value_column).alias(output_column), *extra_aggs
        )

    sum_aggs = [sum_or_zero(name).alias(name) for name in ("sales_amount", "quantity")]
    date_aggs = F.min("order_date").alias("first"), F.max("order_date").alias("last")
    order_stats = count_distinct_salted(lines, "order_number", "orders", *date_aggs)
    product_stats = count_distinct_salted(
        products.attach(lines), "product_key", "products", *sum_aggs
    )
    buyer_totals = (
        union_by_name([order_stats, product_stats])
        .groupBy("buyer")
        .agg(
            sum_or_zero("orders").alias("orders"),
            sum_or_zero("products").alias("products"),
            *sum_aggs,
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
        )
    )
    all_customers = customers.entries.select(
        "buyer", "customer_key", "customer_id", "country"
    )
    summary = (
        lookup_join(all_customers, materialize(buyer_totals), "buyer")
        .drop("buyer")
        .fillna(0)
    )
    return summary.withColumn(
        "average_order_value", safe_ratio(col("sales_amount"), col("orders"))
    )


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for known customers, grouped into cohorts by first order month."""
    customer_months = (
        sales.dropna(subset="sls_order_dt")
        .groupBy(
            col("sls_cust_id").alias("cst_id"),
            truncate_to_month("sls_order_dt").alias("month"),
        )
        .agg(sum_or_zero("sls_sales").alias("spent"))
        .join(_distinct_customer_ids(customers), "cst_id")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("cst_id")))
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    activity = customer_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), F.sum("spent").alias("sales_amount")
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "sales_amount",
    )


def compute_rfm_metrics(
    sales: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per known customer from orders placed before `today`."""
    rfm_metrics = (
        sales.filter(col("sls_order_dt") < date_literal(today))
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            datediff(date_literal(today), F.max("sls_order_dt")).alias("recency_days"),
            count_distinct("sls_ord_num").alias("orders"),
            sum_or_zero("sls_sales").alias("sales_amount"),
        )
    )
    return materialize(
        rfm_metrics.join(
            _distinct_customer_ids(customers).toDF("customer_id"), "customer_id"
        )
    )


def score_customers(rfm_metrics: DataFrame) -> DataFrame:
    """Score each metric from `compute_rfm_metrics` from 1 to 5 by the share of customers who rank strictly lower.

    To avoid ranking individual customers, the minimum value for each score is derived from a histogram. Every
    customer is then compared against these thresholds, of which there are at most fifteen.
    """
    ranking_exprs = {
        "recency_score": -col("recency_days").cast("bigint"),
        "frequency_score": col("orders"),
        "spend_score": col("sales_amount"),
    }
    unpivoted = rfm_metrics.withColumns(ranking_exprs).unpivot(
        [], list(ranking_exprs), "measure", "merit"
    )
    cumulative_counts = add_running_total(
        materialize(unpivoted.groupBy("measure", "merit").count()),
        ["measure"],
        ["merit"],
        "count",
    )
    score = 1 + integer_divide(
        (col("running") - col("count")) * MAX_RFM_SCORE, col("total")
    )
    thresholds = sorted(
        cumulative_counts.groupBy("measure", score).agg(F.min("merit")).collect()
    )

    def build_score_expr(name: str) -> Column:
        score_expr = lit(1)
        for metric, threshold_score, min_value in thresholds:
            if metric == name:
                score_expr = when(
                    ranking_exprs[name] >= min_value, threshold_score
                ).otherwise(score_expr)
        return score_expr

    return rfm_metrics.withColumns(
        {name: build_score_expr(name) for name in ranking_exprs}
    )


def _distinct_customer_ids(customers: DataFrame) -> DataFrame:
    """Deduplicate IDs for an inner join. Spark may push a semi join below the aggregation, causing skew on hot keys."""
    return customers.select("cst_id").distinct()
