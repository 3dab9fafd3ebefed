"""Tests for physical plan properties that affect performance at scale."""

import re

import pyarrow.parquet as pq
import pytest

from cupel.plain_sql import build_plain_sql
from cupel.plans.gold import read_star
from cupel.plans.jobs import (
    gold_data_dictionary,
    gold_fact_sales,
    gold_publish_views,
    gold_sales_wide,
)
from cupel.plans.silver import read_silver
from cupel.quality import jobs as quality
from cupel.reports.jobs import (
    cohort_retention,
    customer_report,
    monthly_sales_trend,
    sales_cube,
    sales_key_figures,
)
from cupel.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from cupel.session import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_ROWS, override_settings
from cupel.sources.extracts import validate_lines
from cupel.sources.inputs import read_archive
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_result,
    executed_plan,
    connect_duckdb,
)

# The JVM does not JIT-compile methods above this size. It interprets them, which is tens of times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize("table", [SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES])
def test_row_level_cleaning_uses_no_shuffle_or_python_udf(spark, small_data, table):
    assert not re.search(
        "Exchange|Python|Arrow", executed_plan(read_silver(spark, small_data)[table])
    )


def test_customers_are_deduplicated_map_side_before_single_shuffle(spark, small_data):
    _, before_shuffle = executed_plan(read_silver(spark, small_data)[CUSTOMERS]).split(
        "Exchange"
    )
    assert "partial_min" in before_shuffle


def test_quality_check_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = executed_plan(quality.check_product_cost(spark, small_data))
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in plan
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan


def test_quality_report_scans_sales_once_per_layer(spark, small_data):
    assert (
        executed_plan(quality.quality_report(spark, small_data)).count(
            "FileScan parquet [sls_"
        )
        == 2
    )


def test_fact_table_is_not_shuffled_when_dimensions_are_small(spark, small_data):
    assert "ShuffleQueryStage" not in executed_plan(
        read_star(spark, small_data).fact_sales()
    )


def test_large_dimensions_are_not_broadcast_or_moved_to_single_partition(
    spark, small_data
):
    with override_settings(spark, LARGE_TABLE_CONF):
        plan = executed_plan(read_star(spark, small_data).fact_sales())
    assert not re.search("Broadcast|SinglePartition|Cartesian", plan)
    assert "_row_slice" in plan


@pytest.mark.parametrize("job", [cohort_retention, quality.check_sales_orphans])
def test_sales_are_preaggregated_before_shuffle_when_aqe_broadcast_is_disabled(
    spark, small_data, job
):
    with override_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    ):
        *fragments_above_scans, _ = executed_plan(job(spark, small_data)).split(
            "FileScan parquet [sls_"
        )
    assert fragments_above_scans
    assert all(
        "partial_sum" in fragment.rpartition("Exchange")[2]
        for fragment in fragments_above_scans
    )


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        (gold_fact_sales, 2),
        (gold_sales_wide, 2),
        (sales_cube, 2),
        (sales_key_figures, 3),
        (monthly_sales_trend, 3),
    ],
)
def test_total_scans_of_large_sales_table_are_bounded(
    spark, small_data, monkeypatch, job, most_scans
):
    executed_dfs, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "collect", lambda df: executed_dfs.append(df) or original_collect(df)
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: executed_dfs.append(df) or original_write(df)),
    )
    with override_settings(spark, LARGE_TABLE_CONF):
        job(spark, small_data).collect()
        monkeypatch.undo()
        plans = [
            executed_plan(df)
            for df in executed_dfs
            if any(SALES in file for file in df.inputFiles())
        ]
    assert 0 < sum(plan.count("FileScan parquet [sls_") for plan in plans) <= most_scans


def test_publishing_and_counting_views_has_no_redundant_scans(
    spark, awkward_data, monkeypatch
):
    executed_dfs, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: executed_dfs.append(df) or original_collect(df)
    )
    with override_settings(spark, {**LARGE_TABLE_CONF, HOT_KEY_ROWS: "50"}):
        counts_df = gold_publish_views(spark, awkward_data)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in executed_dfs]
    final_plans = "".join(
        plan.partition("\n+- == Initial Plan ==")[0] for plan in plans
    )
    # One scan to detect hot keys, plus one row count for each of the two stages.
    assert len(re.findall(r"FileScan parquet [\w.]*\[sls_", final_plans)) == 3
    assert len(re.findall(rf"FileScan parquet [\w.]*{CATEGORIES}", final_plans)) == 2
    assert (
        len(
            re.findall(
                rf"FileScan parquet [\w.]*{LOCATIONS}\[cid#\d+,cntry", final_plans
            )
        )
        == 2
    )
    assert_same_result(
        counts_df,
        connect_duckdb(awkward_data).sql(build_plain_sql("gold_publish_views")),
    )


def test_codegen_methods_stay_within_jit_size_limit(spark, small_data, capsys):
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        read_star(spark, small_data).wide_sales().explain("codegen")
        quality.quality_report(spark, small_data).explain("codegen")
        quality.check_sales_date_order(spark, small_data).explain("codegen")
        validate_lines(read_archive(spark, small_data)).dropna().explain("codegen")
    method_sizes = map(
        int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    )
    assert max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def test_wide_table_files_are_zstd_compressed_and_sorted_by_product_key(
    spark, small_data, any_size
):
    files = gold_sales_wide(spark, small_data).inputFiles()
    assert files
    for file in files:
        keys = pq.read_table(file)["product_key"].drop_null().to_pylist()
        assert keys == sorted(keys)
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_data_dictionary_preaggregates_sales_before_shuffle_when_dimensions_are_large(
    spark, medium_data
):
    # The threshold is high enough to broadcast the duplicate keys, but too low for either dimension.
    with override_settings(
        spark, {BROADCAST_BYTES: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        *fragments_above_scans, _ = executed_plan(
            gold_data_dictionary(spark, medium_data)
        ).split("FileScan parquet [sls_")
    assert fragments_above_scans
    assert all(
        "partial_sum" in fragment.rpartition("Exchange")[2]
        for fragment in fragments_above_scans
    )


def test_customer_report_repartitions_into_bounded_tasks_before_distinct_aggregation(
    spark, small_data, written_plans
):
    line_count = read_star(spark, small_data).lines().count()
    with override_settings(spark, {TASK_ROWS: "200"}):
        customer_report(spark, small_data)
    (plan,) = (plan for plan in written_plans if "FileScan parquet [sls_" in plan)
    for fragment in plan.split("FileScan parquet [sls_")[:-1]:
        first_stage = fragment.rpartition("Exchange")[2]
        assert not re.search("Aggregate|Expand", first_stage)
        assert (
            int(re.search(r"(\d+)\), REPARTITION", first_stage)[1]) >= line_count / 200
        )
