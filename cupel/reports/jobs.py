"""Job entry points that run the reports against a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.gold import read_star
from cupel.plans.silver import read_silver
from cupel.reports import backlog, customers, estimates, products, sales
from cupel.schemas import CUSTOMERS, PRODUCTS, SALES
from cupel.sources.inputs import SNAPSHOT_DAY
from cupel.sources.tables import Table


def sales_key_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall revenue, units, orders, customers and products as a single row."""
    return sales.compute_kpis(read_star(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, orders and customers, with year-to-date sales and year-over-year growth."""
    return sales.compute_monthly_trend(read_star(spark, data_dir))


def daily_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2021, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the size and value of the unshipped backlog, and its overdue lines, per day and category."""
    return backlog.compute_daily_backlog(
        read_star(spark, data_dir), first_day, last_day
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by year, category and country with all subtotals, for use in dashboards."""
    return sales.build_sales_cube(read_star(spark, data_dir))


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by customer age at order time, gender, marital status and product line."""
    return sales.aggregate_by_demographics(read_star(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping lead times and counts of late and unshipped lines by month and country."""
    return sales.summarize_shipping_times(read_star(spark, data_dir))


def top_products_by_category(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the best-selling products per category and year, with their share of category revenue."""
    return products.rank_top_products(read_star(spark, data_dir), top_n)


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current product's customer count, revenue, margin and ABC class by revenue."""
    return products.summarize_products(read_star(spark, data_dir))


def sales_point_in_time_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's margin at the cost in effect on its order date. The star schema only has current costs."""
    silver = read_silver(spark, data_dir)
    return products.compute_historical_margins(silver[SALES], silver[PRODUCTS])


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders, products, revenue, first and last order dates and average order value."""
    return customers.summarize_customers(read_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend by month for each monthly cohort of new customers."""
    silver = read_silver(spark, data_dir)
    return customers.compute_cohort_retention(silver[SALES], silver[CUSTOMERS])


def customer_rfm(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each purchasing customer's recency, frequency and spend, scored from 1 to 5 relative to all others."""
    silver = read_silver(spark, data_dir)
    return customers.score_customers(
        customers.compute_rfm_metrics(silver[SALES], silver[CUSTOMERS], today)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a sketch of each month's buyers, then estimate monthly and trailing-year buyers from the sketches."""
    sketch_table = Table.in_scratch(
        spark, "monthly_buyers", estimates.MONTHLY_BUYERS_SCHEMA
    )
    sketch_table.replace(
        estimates.build_monthly_buyer_sketches(read_silver(spark, data_dir)[SALES])
    )
    return estimates.estimate_active_buyers(sketch_table.read())


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate order value percentiles per year, by default the quartiles and upper tail."""
    return estimates.estimate_order_value_quantiles(
        read_silver(spark, data_dir)[SALES], percents
    )
