"""Streaming jobs. Each replays a data folder's rows through a streaming query and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.sizes import estimate_size_bytes
from cupel.plans.gold import PRODUCT_DIMENSION, read_star
from cupel.schemas import CLEAN_SCHEMAS, CUSTOMERS, SALES
from cupel.session import limit_task_size
from cupel.sources.inputs import read_archive, read_bronze, read_changes
from cupel.sources.tables import Table
from cupel.streaming import bronze, monitors, silver
from cupel.streaming.landing import replay_as_stream

# Used to estimate the row count from the size of the sales files. Deliberately low, to err towards smaller tasks.
_MIN_LINE_BYTES = 8


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route archived lines to six typed tables and a quarantine table, and return the counts per delivery."""
    tables = {
        name: Table.in_scratch(spark, name, schema)
        for name, schema in bronze.ROUTED_SCHEMAS.items()
    }
    replay_as_stream(
        read_archive(spark, data_dir),
        lambda stream_df: bronze.route_lines(stream_df, tables),
    )
    return bronze.summarize_routing(tables)


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean a stream of raw sales lines, and return the stored result."""
    table = Table.in_scratch(spark, SALES, CLEAN_SCHEMAS[SALES])
    sales_df = read_bronze(spark, data_dir)[SALES]
    # On both sides of the shuffle, each task holds all of its distinct lines for a micro-batch in memory.
    with limit_task_size(spark, estimate_size_bytes(sales_df) // _MIN_LINE_BYTES):
        replay_as_stream(
            sales_df,
            lambda stream_df: silver.append_deduplicated_sales(stream_df, table),
        )
    return table.read()


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all customer records and return the latest cleaned record per customer, regardless of arrival order."""
    table = Table.in_scratch(spark, CUSTOMERS, silver.TRACKED_CUSTOMERS_SCHEMA)
    customers_df = read_bronze(spark, data_dir)[CUSTOMERS].unionByName(
        read_changes(spark, data_dir)[CUSTOMERS]
    )
    replay_as_stream(
        customers_df, lambda stream_df: silver.track_customers(stream_df, table)
    )
    return silver.read_latest_customers(table)


def stream_daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily revenue per product category from a stream of raw sales lines."""
    table = Table.in_scratch(spark, "category_sales", monitors.CATEGORY_SALES_SCHEMA)
    category_lookup = read_star(spark, data_dir).link(PRODUCT_DIMENSION, ["category"])
    replay_as_stream(
        read_bronze(spark, data_dir)[SALES],
        lambda df: monitors.track_category_sales(df, category_lookup, table),
    )
    return table.read()


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count invalid dates and amounts per day from a stream of raw sales lines."""
    table = Table.in_scratch(spark, "fault_counts", monitors.QUALITY_COUNTS_SCHEMA)
    replay_as_stream(
        read_bronze(spark, data_dir)[SALES],
        lambda df: monitors.track_quality_counts(df, table),
    )
    return table.read()
