"""Parquet tables with atomic overwrites, so readers never see an empty or partially written table.

Spark's overwrite mode deletes the old files first, so a failed job loses the table. Here Spark writes new rows
to a new folder, and a single-line commit log entry then records which folders make up the table.
"""

import operator
import posixpath
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from cupel.functions.dates import timestamp_literal
from cupel.schemas import LOAD_TIME_COLUMN, TEXT
from cupel.sources.folders import (
    CommitLog,
    OwnFolder,
    qualify_path,
    has_content,
    list_names,
)
from cupel.sources.scratch import new_scratch_path, create_literal_df

FULL_PART = "all"
# Label for externally managed Parquet files. Unlike other parts, they are recorded with their full path.
ATTACHED_PART = "attached"

_ACCEPTED = "accepted"
_REJECTED = f"{_ACCEPTED}-false"
_PART = "part"


class TextTooLongError(ValueError):
    """An entire write was rejected because a string exceeds the table's length limit. `state` is the SQLSTATE."""

    code, state = "TEXT_TOO_LONG", "22001"

    def __init__(self, table: str, column: str, length: int, limit: int):
        super().__init__(
            f"{table}.{column} takes {limit} characters, but a value has {length}"
        )
        self.table = table
        self.column = column


@dataclass(frozen=True)
class StagedWrite:
    """A table version that is written but not yet committed. `rows` and `rejected` count new and rejected rows."""

    folder: OwnFolder
    parts: Mapping[str, str]
    rows: int
    rejected: int = 0

    def discard(self) -> None:
        """Delete the staged files instead of committing them."""
        self.folder.remove()


class Table:
    """A Parquet table with a declared schema, made up of labelled parts such as months or micro-batches.

    Supports any number of concurrent readers and a single writer. A DataFrame from `read` is a snapshot that
    stays readable through the next commit. Incoming columns are resolved by name, and new rows may be derived
    from the table itself. If `max_text` is set, any write containing a longer string raises `TextTooLongError`.
    Tables with the same `shared_journal` can be committed together with `commit_atomically`.
    `compression` overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        on_change: Callable[[], None] = lambda: None,
        max_text: int | None = None,
        shared_journal: CommitLog | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = folder
        self.name = posixpath.basename(folder)
        self.data_folder = f"{folder}/data"
        self.journal = shared_journal or CommitLog(spark, f"{folder}/commits")
        self._shares_journal = shared_journal is not None
        self._on_change = on_change
        self._max_text = max_text
        self._compression = compression
        self._committed: list[OwnFolder] = []

    @classmethod
    def in_scratch(cls, spark: SparkSession, name: str, schema: StructType) -> "Table":
        """Create an empty temporary table that lives as long as the Spark application."""
        return cls(spark, new_scratch_path(spark, name), schema)

    def parts(self, log_entry: Mapping[str, Any] | None = None) -> dict[str, str]:
        """Map each part's label to its folder under `data_folder`, as of `log_entry` or the latest commit."""
        log_entry = self.journal.latest() if log_entry is None else log_entry
        return dict(log_entry.get(self.name, {}) if self._shares_journal else log_entry)

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the parts with the given labels."""
        parts = self.parts()
        return self.read_parts(
            parts
            if labels is None
            else {label: parts[label] for label in parts if label in labels}
        )

    def read_parts(
        self, parts: Mapping[str, str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given parts, which may come from a staged write or a commit log entry."""
        if not parts:
            return create_literal_df(self.spark, [], schema or self.schema)
        paths = [
            path if label == ATTACHED_PART else f"{self.data_folder}/{path}"
            for label, path in parts.items()
        ]
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def conform(self, df: DataFrame, load_time: datetime | None = None) -> DataFrame:
        """Select the table's columns from `df` by name, in schema order and cast to the declared types.

        If the table has a load time column that `df` lacks, it is set to `load_time`, which defaults to now.
        """
        return _conform_to_schema(df, self.schema, load_time)

    def is_too_long(self) -> Column:
        """Return a non-null predicate that is true for rows with a string over the table's length limit."""
        return reduce(
            operator.or_,
            (length > self._max_text for length in self._text_lengths().values()),
            lit(False),
        )

    def replace(
        self, df: DataFrame, label: str = FULL_PART, partition_by: Column | None = None
    ) -> int:
        """Overwrite the table with `df` and return the row count. Partitions are labelled `<label>-<value>`."""
        return self.commit(self.draft(df, label, partition_by))

    def replace_parts(
        self,
        df: DataFrame,
        label: str,
        partition_by: Column | None = None,
        outdated: Collection[str] = (),
    ) -> int:
        """Like `replace`, but retain parts with other labels unless they are listed in `outdated`."""
        return self.commit(
            self.with_other_parts(self.draft(df, label, partition_by), outdated)
        )

    def append(self, df: DataFrame, load_time: datetime | None = None) -> int:
        """Append `df` atomically and return the row count. Not idempotent: appending twice duplicates the rows."""
        return self.replace_parts(self.conform(df, load_time), uuid.uuid4().hex)

    def attach(self, parquet_path: str) -> None:
        """Point the table at existing Parquet files without copying them. The files are never modified."""
        _commit_states({self: {ATTACHED_PART: qualify_path(self.spark, parquet_path)}})

    def clear(self) -> None:
        """Truncate the table."""
        _commit_states({self: {}})

    def draft(
        self, df: DataFrame, label: str = FULL_PART, partition_by: Column | None = None
    ) -> StagedWrite:
        """Stage `df` in a new folder without committing it."""
        if partition_by is None:
            return self._write(self.conform(df), label)
        df = df.withColumn(_PART, partition_by)
        return self._write(
            _conform_to_schema(df, StructType([*self.schema, df.schema[_PART]])),
            label,
            is_split=True,
        )

    def draft_sorted_out(
        self, df: DataFrame, is_rejected: Column, reject_table: "Table"
    ) -> tuple[StagedWrite, StagedWrite]:
        """Stage valid rows for this table and rejected rows for `reject_table`, evaluating `df` only once.

        `df` must have the columns of both tables in their declared types, and `is_rejected` must never be null.
        """
        combined = self._write(
            df.withColumn(_PART, ~is_rejected), _ACCEPTED, is_split=True
        )
        parts = dict(combined.parts)
        if rejected_path := parts.pop(_REJECTED, None):
            rejected = reject_table.draft(
                self.read_parts({_REJECTED: rejected_path}, reject_table.schema)
            )
            OwnFolder.release(rejected_path)
        else:
            rejected = StagedWrite(
                OwnFolder(self.spark, reject_table.data_folder, "rows"), {}, 0
            )
        return (
            StagedWrite(
                combined.folder, parts, combined.rows - rejected.rows, rejected.rows
            ),
            rejected,
        )

    def with_other_parts(
        self, staged: StagedWrite, outdated: Collection[str] = ()
    ) -> StagedWrite:
        """Return `staged` extended with the table's current parts, except those it replaces or that are `outdated`."""
        retained_parts = {
            label: path for label, path in self.parts().items() if label not in outdated
        }
        return replace(staged, parts={**retained_parts, **staged.parts})

    def commit(self, staged: StagedWrite) -> int:
        """Commit a staged write and return the number of new rows."""
        commit_atomically({self: staged})
        return staged.rows

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by overwrites and failed writes."""
        parts = self.parts()
        in_use = set(parts.values())
        top_folders = _top_level_folders(parts)
        names = [
            name
            for name in list_names(self.spark, self.data_folder)
            if name not in top_folders
        ]
        for parent in {
            path.partition("/")[0]
            for label, path in parts.items()
            if label != ATTACHED_PART
        } - in_use:
            names += [
                f"{parent}/{part}"
                for part in list_names(self.spark, f"{self.data_folder}/{parent}")
            ]
        return [
            f"{self.data_folder}/{name}" for name in sorted(names) if name not in in_use
        ]

    def free_unused(self) -> list[str]:
        """Delete the `unused_folders` written by this run and return their paths. Must not run during a write."""
        return [
            path
            for path in self.unused_folders()
            if OwnFolder.release(path.removeprefix(f"{self.data_folder}/"))
        ]

    def footprint(self) -> DataFrame:
        """Return one row with `rows_on_disk` and `bytes_on_disk` for all data files, including unreferenced ones."""
        if not has_content(self.spark, self.data_folder):
            return self.spark.sql("SELECT 0L AS rows_on_disk, 0L AS bytes_on_disk")
        read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
        df = self.spark.read.schema(self.schema).parquet(
            self.data_folder, **read_options
        )
        files_df = self.spark.read.format("binaryFile").load(
            self.data_folder, **read_options
        )
        total_bytes = files_df.agg(coalesce(F.sum("length"), lit(0))).scalar()
        return df.agg(count("*").alias("rows_on_disk")).withColumn(
            "bytes_on_disk", total_bytes
        )

    def _text_lengths(self) -> dict[str, Column]:
        text_columns = [
            field.name
            for field in self.schema
            if self._max_text and field.dataType == TEXT
        ]
        return {name: coalesce(F.length(name), lit(0)) for name in text_columns}

    def _write(self, df: DataFrame, label: str, is_split: bool = False) -> StagedWrite:
        folder = OwnFolder(self.spark, self.data_folder, "rows")
        observation = Observation()
        lengths = self._text_lengths()
        max_lengths = (F.max(length).alias(name) for name, length in lengths.items())
        df = df.observe(observation, count("*").alias("_rows"), *max_lengths)
        try:
            df.write.parquet(
                folder.path,
                partitionBy=_PART if is_split else None,
                compression=self._compression,
            )
            metrics = observation.get
            for name in lengths:
                if (metrics[name] or 0) > self._max_text:
                    raise TextTooLongError(
                        self.name, name, metrics[name], self._max_text
                    )
        except Exception:
            folder.remove()
            raise
        if not is_split:
            return StagedWrite(folder, {label: folder.name}, metrics["_rows"])
        folder.parts = list_names(self.spark, folder.path)
        parts = {
            name.replace(f"{_PART}=", f"{label}-"): f"{folder.name}/{name}"
            for name in folder.parts
        }
        return StagedWrite(folder, parts, metrics["_rows"])

    def _after_switch(
        self, previous_parts: Mapping[str, str], current_parts: Mapping[str, str]
    ) -> None:
        """Call `on_change`, then delete folders this instance committed that neither of the last two versions uses."""
        self._on_change()
        in_use = _top_level_folders(previous_parts) | _top_level_folders(current_parts)
        for folder in [
            folder for folder in self._committed if folder.name not in in_use
        ]:
            folder.remove()
            self._committed.remove(folder)


def commit_atomically(
    staged_writes: Mapping[Table, StagedWrite], **metadata: Any
) -> None:
    """Commit staged writes to tables that share a commit log, in a single entry that also stores `metadata`."""
    _commit_states(
        {table: staged.parts for table, staged in staged_writes.items()}, **metadata
    )
    for table, staged in staged_writes.items():
        table._committed.append(staged.folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` in a new scratch table and read it back."""
    table = Table.in_scratch(df.sparkSession, name, df.schema)
    table.replace(df)
    return table.read()


def _commit_states(
    parts_by_table: Mapping[Table, Mapping[str, str]], **metadata: Any
) -> None:
    (commit_log,) = {table.journal for table in parts_by_table}
    entry = previous_entry = commit_log.latest()
    for table, parts in parts_by_table.items():
        entry = (
            {**entry, **metadata, table.name: parts} if table._shares_journal else parts
        )
    commit_log.record(entry)
    for table, parts in parts_by_table.items():
        table._after_switch(table.parts(previous_entry), parts)


def _conform_to_schema(
    df: DataFrame, schema: StructType, load_time: datetime | None = None
) -> DataFrame:
    if LOAD_TIME_COLUMN in schema.names and LOAD_TIME_COLUMN not in map(
        str.lower, df.columns
    ):
        df = df.withColumn(
            LOAD_TIME_COLUMN, timestamp_literal(load_time or datetime.now())
        )
    return df.select(*schema.names).to(schema)


def _top_level_folders(parts: Mapping[str, str]) -> set[str]:
    return {folder.partition("/")[0] for folder in parts.values()}
