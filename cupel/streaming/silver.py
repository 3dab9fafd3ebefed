"""Incrementally update the silver sales and customer tables from streams of raw rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from cupel.operators.ordering import get_first_per_key
from cupel.plans.silver import clean_sales, customer_dedup_order, standardize_customers
from cupel.schemas import BIGINT, CLEAN_SCHEMAS, CUSTOMERS, extend_schema
from cupel.sources.tables import Table
from cupel.streaming.sinks import COMPACT_AFTER_BATCHES, append_batch

TRACKED_CUSTOMERS_SCHEMA = extend_schema(CLEAN_SCHEMAS[CUSTOMERS], records_seen=BIGINT)


def append_deduplicated_sales(
    raw_sales_df: DataFrame, table: Table
) -> DataStreamWriter:
    """Clean and append the first occurrence of each raw sales line, dropping exact duplicates.

    `dropDuplicates` would shuffle all copies of a line to one task, whereas an aggregation combines them before
    the shuffle. A line is new if it was first and last seen in the same micro-batch.
    """
    # In a stream this is the micro-batch start time, which is restored from the checkpoint when a batch is replayed.
    timestamped_df = raw_sales_df.withColumn("_batch_time", current_timestamp())
    distinct_df = timestamped_df.groupBy(*raw_sales_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    cleaned_df = clean_sales(distinct_df.filter("_is_new"))
    return cleaned_df.writeStream.outputMode("update").foreachBatch(
        partial(append_batch, table)
    )


def track_customers(
    raw_customers_df: DataFrame, table: Table, merge_after: int = COMPACT_AFTER_BATCHES
) -> DataStreamWriter:
    """Maintain each customer's top-ranked record in `table`, cleaned, with a count of the records seen so far.

    Each micro-batch appends only the changed customers, and `read_latest_customers` skips their superseded rows.
    Compaction removes those rows every `merge_after` batches. The state store holds the top-ranked raw record,
    because ties are broken on values that cleaning changes.
    """
    valid_df = raw_customers_df.filter(col("cst_id").isNotNull())
    deduplicated_df = get_first_per_key(
        valid_df, ["cst_id"], customer_dedup_order(), count("*").alias("records_seen")
    )

    def write_batch(changed_df: DataFrame, batch_id: int) -> None:
        if len(table.parts()) >= merge_after:
            table.replace(read_latest_customers(table))
        append_batch(table, changed_df, batch_id, merge_after)

    return (
        standardize_customers(deduplicated_df)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )


def read_latest_customers(table: Table) -> DataFrame:
    """Return the latest row for each customer from a table maintained by `track_customers`."""
    return get_first_per_key(table.read(), ["cst_id"], [-col("records_seen")])
