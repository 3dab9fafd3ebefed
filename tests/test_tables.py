"""Tests that table writes are atomic and that tables delete only the files they wrote."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from cupel.schemas import BIGINT, TEXT, TIMESTAMP, make_schema
from cupel.sources.folders import CommitLog
from cupel.sources.scratch import materialize, get_shared_folder
from cupel.sources.tables import Table, TextTooLongError, commit_atomically
from tests.support import row_multiset, create_df

SCHEMA = make_schema(id=BIGINT, name=TEXT)
ROWS = [(1, "a"), (2, None), (2, None)]


@pytest.fixture
def table(spark, tmp_path):
    populated_table = Table(spark, str(tmp_path / "table"), SCHEMA)
    populated_table.replace(create_df(spark, ROWS, SCHEMA))
    return populated_table


def reopen_table(table):
    return Table(table.spark, table.folder, SCHEMA)


def test_new_table_is_empty_with_declared_schema(spark):
    df = Table.in_scratch(spark, "new", SCHEMA).read()
    assert (df.schema, df.count()) == (SCHEMA, 0)


@pytest.mark.parametrize("change", [Table.replace, Table.append])
def test_failed_write_keeps_existing_rows_and_leaves_no_orphan_files(
    spark, table, change
):
    failing_df = spark.range(100, numPartitions=1).withColumn(
        "name", when(col("id") == 99, raise_error("broken"))
    )
    with pytest.raises(PySparkException, match="broken"):
        change(table, failing_df)
    assert row_multiset(reopen_table(table).read()) == row_multiset(ROWS)
    assert table.unused_folders() == []


def test_retried_task_writes_and_counts_rows_exactly_once(spark, table):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    df = spark.range(60_000, numPartitions=2).withColumn("name", lit("x"))
    assert table.replace(df.mapInArrow(fail_on_first_attempt, SCHEMA)) == 60_000
    assert table.read().count() == table.read().distinct().count() == 60_000


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 10))
    assert row_multiset(table.read()) == row_multiset(
        (row_id + 10, name) for row_id, name in ROWS
    )
    assert row_multiset(snapshot_df) == row_multiset(ROWS)


def test_append_resolves_columns_by_name(spark, table):
    assert (
        table.append(
            create_df(spark, [("x", "b", 3)], "other string, name string, id int")
        )
        == 1
    )
    assert row_multiset(table.read()) == row_multiset([*ROWS, (3, "b")])


@pytest.mark.parametrize(
    "columns", ["id string, name string", "number string, name string"]
)
def test_append_rejects_schema_mismatch(spark, table, columns):
    with pytest.raises(AnalysisException):
        table.append(create_df(spark, [("1", "a")], columns))


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(
    spark, table, start_new_run
):
    (previous_folder,) = Path(table.data_folder).iterdir()
    start_new_run()
    reopened_table = reopen_table(table)
    for _ in range(3):
        reopened_table.replace(create_df(spark, ROWS, SCHEMA))
    assert str(previous_folder) in reopened_table.unused_folders()
    assert len(list(Path(table.data_folder).iterdir())) == 3
    assert len(reopened_table.free_unused()) == 1
    assert reopened_table.unused_folders() == [str(previous_folder)]


def test_attached_external_files_are_not_modified(spark, table, tmp_path):
    create_df(spark, [(7, "z")], SCHEMA).write.parquet(str(tmp_path / "theirs"))
    external_files = sorted((tmp_path / "theirs").iterdir())
    table.attach(str(tmp_path / "theirs"))
    table.append(create_df(spark, ROWS, SCHEMA))
    assert row_multiset(table.read()) == row_multiset([(7, "z"), *ROWS])
    table.clear()
    table.clear()
    assert sorted((tmp_path / "theirs").iterdir()) == external_files


def test_accepted_and_rejected_rows_are_replaced_in_single_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "commits"))
    accepted_table = Table(
        spark, str(tmp_path / "accepted"), SCHEMA, shared_journal=commit_log
    )
    rejects_table = Table(
        spark,
        str(tmp_path / "rejects"),
        make_schema(id=BIGINT),
        shared_journal=commit_log,
    )

    def split_and_commit(df):
        accepted, rejected = accepted_table.draft_sorted_out(
            df, isnull("name"), rejects_table
        )
        commit_atomically({accepted_table: accepted, rejects_table: rejected})
        return accepted.rows, accepted.rejected

    assert split_and_commit(create_df(spark, ROWS, SCHEMA)) == (1, 2)
    assert (
        row_multiset(accepted_table.read()),
        row_multiset(rejects_table.read()),
    ) == (row_multiset(ROWS[:1]), row_multiset([(2,), (2,)]))
    assert split_and_commit(accepted_table.read()) == (1, 0)
    assert rejects_table.read().count() == 0
    assert len(list((tmp_path / "commits").glob("*.json"))) == 2


@pytest.mark.parametrize("change", [Table.replace, Table.append])
def test_text_over_max_length_fails_entire_write(spark, table, change):
    limited_table = Table(spark, table.folder, SCHEMA, max_text=3)
    with pytest.raises(
        TextTooLongError, match="table.name takes 3 characters, but a value has 4"
    ):
        change(limited_table, create_df(spark, [(3, "ok"), (4, "abc ")], SCHEMA))
    assert (row_multiset(limited_table.read()), limited_table.unused_folders()) == (
        row_multiset(ROWS),
        [],
    )
    assert (
        change(limited_table, create_df(spark, [(3, "😀😀😀"), (4, None)], SCHEMA)) == 2
    )


def test_load_timestamp_is_populated_only_when_missing(spark):
    table = Table.in_scratch(
        spark, "stamped", make_schema(id=BIGINT, dwh_create_date=TIMESTAMP)
    )
    row_time = datetime(2020, 1, 1)
    load_time = datetime(2021, 1, 1)
    start_time = datetime.now()
    table.append(create_df(spark, [(1, row_time)], table.schema), load_time)
    table.append(spark.range(2, 3), load_time)
    table.append(spark.range(3, 4))
    timestamps = dict(table.read().collect())
    assert (timestamps[1], timestamps[2]) == (
        row_time,
        load_time,
    ) and start_time <= timestamps[3] <= datetime.now()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )
