"""Tests that a stream crashing between the table commit and the checkpoint commit neither loses nor duplicates rows."""

import pytest
from pyspark.errors import StreamingQueryException

from cupel.plain_sql import build_plain_sql
from cupel.plans.gold import PRODUCT_DIMENSION, read_star
from cupel.schemas import BIGINT, CLEAN_SCHEMAS, CUSTOMERS, SALES, make_schema
from cupel.session import TASK_ROWS, override_settings
from cupel.sources.inputs import read_archive, read_bronze, read_changes
from cupel.sources.tables import Table
from cupel.streaming import bronze, monitors, silver
from cupel.streaming.jobs import stream_silver_sales
from cupel.streaming.landing import run_available_now, read_landing
from cupel.streaming.sinks import append_batch
from tests.support import assert_same_result, row_multiset, create_df, connect_duckdb


class CrashingRun:
    """Runs a query over two micro-batches. The second fails right after a table commit and is then retried."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._is_armed = False

    def table(self, schema, name="table"):
        return Table(
            self._spark,
            f"{self._folder}/{name}",
            schema,
            on_change=self._crash_if_armed,
        )

    def feed(self, df, build_query):
        spark = self._spark
        landing_path = f"{self._folder}/landing"
        records = df.collect()

        def run_query():
            run_available_now(
                spark,
                build_query(read_landing(spark, landing_path, df.schema)),
                f"{self._folder}/checkpoint",
            )

        create_df(spark, records[::2], df.schema).write.parquet(f"{landing_path}/first")
        run_query()
        create_df(spark, records[1::2], df.schema).write.parquet(
            f"{landing_path}/second"
        )
        self._is_armed = True
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_query()
        run_query()

    def _crash_if_armed(self):
        if self._is_armed:
            self._is_armed = False
            raise OSError("power cut")


@pytest.fixture
def run(spark, tmp_path):
    return CrashingRun(spark, tmp_path)


@pytest.fixture
def expected(awkward_data):
    conn = connect_duckdb(awkward_data)
    return lambda name: conn.sql(build_plain_sql(name))


@pytest.fixture
def raw(spark, awkward_data):
    return read_bronze(spark, awkward_data)


def test_line_routing_recovers_from_crash(spark, awkward_data, run, expected):
    tables = {
        name: run.table(schema, name) for name, schema in bronze.ROUTED_SCHEMAS.items()
    }
    run.feed(
        read_archive(spark, awkward_data),
        lambda stream_df: bronze.route_lines(stream_df, tables),
    )
    assert_same_result(
        bronze.summarize_routing(tables), expected("stream_bronze_files")
    )


def test_sales_deduplication_recovers_from_crash(raw, run, expected):
    table = run.table(CLEAN_SCHEMAS[SALES])
    run.feed(
        raw[SALES], lambda stream_df: silver.append_deduplicated_sales(stream_df, table)
    )
    assert_same_result(table.read(), expected("stream_silver_sales"))


@pytest.fixture
def task_bounds(spark, monkeypatch):
    """Record the maximum input bytes per task and the number of state partitions for each sales micro-batch."""
    bounds = []

    def append_batch_spy(table, batch_df, batch_id):
        bounds.append(
            (spark._jconf.filesMaxPartitionBytes(), batch_df.rdd.getNumPartitions())
        )
        append_batch(table, batch_df, batch_id)

    monkeypatch.setattr(silver, "append_batch", append_batch_spy)
    with override_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield bounds


def test_sales_job_scales_partition_count_with_input_size(
    spark, awkward_data, expected, task_bounds
):
    with override_settings(spark, {TASK_ROWS: "200"}):
        assert_same_result(
            stream_silver_sales(spark, awkward_data), expected("stream_silver_sales")
        )
    ((split_bytes, num_partitions),) = set(task_bounds)
    assert split_bytes == 16 << 20
    assert num_partitions > 1


def test_run_available_now_bounds_task_size_and_restores_settings(
    spark, raw, tmp_path, expected, task_bounds
):
    raw[SALES].write.parquet(f"{tmp_path}/landing")
    stream_df = read_landing(spark, f"{tmp_path}/landing", raw[SALES].schema)
    table = Table.in_scratch(spark, SALES, CLEAN_SCHEMAS[SALES])
    run_available_now(
        spark,
        silver.append_deduplicated_sales(stream_df, table),
        f"{tmp_path}/checkpoint",
        batch_rows=3_000_000,
    )
    assert task_bounds == [(16 << 20, 3)]
    assert (
        spark._jconf.filesMaxPartitionBytes(),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (128 << 20, "1")
    assert_same_result(table.read(), expected("stream_silver_sales"))


@pytest.mark.parametrize("merge_after", [1, 100])
def test_customer_tracking_recovers_from_crash(
    spark, awkward_data, raw, run, expected, merge_after
):
    table = run.table(silver.TRACKED_CUSTOMERS_SCHEMA)
    customers_df = read_changes(spark, awkward_data)[CUSTOMERS].union(raw[CUSTOMERS])
    run.feed(
        customers_df,
        lambda stream_df: silver.track_customers(stream_df, table, merge_after),
    )
    assert_same_result(
        silver.read_latest_customers(table), expected("stream_latest_customers")
    )
    assert table.parts().keys() == {"all" if merge_after == 1 else "batch-0", "batch-1"}


def test_category_sales_recover_from_crash(spark, awkward_data, raw, run, expected):
    table = run.table(monitors.CATEGORY_SALES_SCHEMA)
    categories = read_star(spark, awkward_data).link(PRODUCT_DIMENSION, ["category"])
    run.feed(
        raw[SALES],
        lambda stream_df: monitors.track_category_sales(stream_df, categories, table),
    )
    assert_same_result(table.read(), expected("stream_daily_category_sales"))


def test_quality_counts_recover_from_crash(raw, run, expected):
    table = run.table(monitors.QUALITY_COUNTS_SCHEMA)
    run.feed(
        raw[SALES], lambda stream_df: monitors.track_quality_counts(stream_df, table)
    )
    assert_same_result(table.read(), expected("stream_quality_counters"))


def test_append_batch_compacts_completed_batches_and_stays_idempotent(spark):
    table = Table.in_scratch(spark, "numbers", make_schema(id=BIGINT))
    for batch_id in (0, 1, 2, 3, 3, 4):
        append_batch(
            table, spark.range(batch_id, batch_id + 1), batch_id, merge_after=3
        )
    assert table.parts().keys() == {"before-3", "batch-3", "batch-4"}
    assert row_multiset(table.read()) == row_multiset(zip(range(5)))
