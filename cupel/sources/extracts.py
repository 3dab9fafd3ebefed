"""File discovery, line validation and parsing for the CRM and ERP CSV extracts.

The format has one header line and no quoting. Every comma is a delimiter, fields map to columns by position,
empty fields are null, and spaces and quotes are treated as data.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    make_valid_utf8,
    split,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cupel.schemas import BRONZE_SCHEMAS, EXTRACT_NAMES, TEXT, make_schema
from cupel.sources.folders import has_content, list_names
from cupel.sources.scratch import create_literal_df
from cupel.sources.spellings import ANY_FIELD, field_pattern

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
CHUNK_MARKER = ".volume-"

# Matches the chunk suffix on a file name, or on a `file=<name>` partition folder that represents a file.
_CHUNK_SUFFIX_PATTERN = re.compile(r"\.volume-\d+$|(/file=[^/]*)\.volume-\d+/[^/]+$")

# Map folder, partition and file names to table names.
_TABLE_BY_FOLDER_NAME = {extract: table for table, extract in EXTRACT_NAMES.items()}
_TABLE_BY_PARTITION_NAME = {
    f"extract_name={name}": table for name, table in _TABLE_BY_FOLDER_NAME.items()
}
_TABLE_BY_FILE_NAME = {
    f"{name}.csv{codec}": table
    for name, table in _TABLE_BY_FOLDER_NAME.items()
    for codec in ("", ".gz", ".bz2")
}


def find_files(spark: SparkSession, source_dir: str) -> dict[str, list[str]]:
    """Return the extract paths for each table, searching `source_dir` and its immediate subfolders.

    An extract is an optionally compressed `<extract>.csv` file or an `<extract>` folder, both case-insensitive,
    or an `extract_name=<extract>` partition folder. Tables without an extract map to an empty list.
    """
    paths_by_table: dict[str, list[str]] = {table: [] for table in EXTRACT_NAMES}

    def scan_folder(folder: str, max_depth: int) -> None:
        for name in list_names(spark, folder):
            path = f"{folder}/{name}"
            if table := _TABLE_BY_FILE_NAME.get(name.lower()):
                paths_by_table[table].append(path)
            elif table := _TABLE_BY_FOLDER_NAME.get(
                name.lower()
            ) or _TABLE_BY_PARTITION_NAME.get(name):
                paths_by_table[table] += [path] if has_content(spark, path) else []
            elif max_depth > 1:
                scan_folder(path, max_depth - 1)

    scan_folder(source_dir.rstrip("/"), max_depth=2)
    return paths_by_table


def header_line(schema: StructType) -> str:
    """Return the expected CSV header for `schema`."""
    return ",".join(schema.names)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files under `paths` as `source_file` and `line_text` rows, skipping headers and blank lines.

    A blank line is empty or contains only spaces. A large file may be split into chunks named `<file>.volume-<n>`,
    each with a header. All chunks of a file share the same `source_file`.
    """
    schema = make_schema(source_file=TEXT, line_text=TEXT)
    if not paths:
        return create_literal_df(spark, [], schema)

    # Spark's CSV reader skips all whitespace, even when locating the header, and its text reader has no line numbers.
    # However, a task reads each input split in order, so the header is the first line of a file's first split.
    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split_id = None
        for batch in batches:
            split_ids, file_paths = (
                batch["split"].to_numpy(),
                batch["file_path"].dictionary_encode(),
            )
            is_split_start = np.concatenate(
                [[split_ids[0] != last_split_id], split_ids[1:] != split_ids[:-1]]
            )
            is_header = is_split_start & (batch["file_block_start"].to_numpy() == 0)
            source_files = pa.array(
                [
                    _CHUNK_SUFFIX_PATTERN.sub(r"\1", path)
                    for path in file_paths.dictionary.to_pylist()
                ]
            )
            yield pa.record_batch(
                [source_files.take(file_paths.indices), batch["line"]], schema.names
            ).filter(~is_header)
            last_split_id = split_ids[-1]

    split_columns = ("_metadata.file_path", "_metadata.file_block_start")
    raw_df = spark.read.text(list(paths), recursiveFileLookup=True)
    lines_df = raw_df.select(
        *split_columns,
        xxhash64(*split_columns).alias("split"),
        make_valid_utf8("value").alias("line"),
    )
    return lines_df.mapInArrow(drop_headers, schema).filter(trim("line_text") != "")


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add a rejection `reason` (null for valid lines) and the parsed `schema` columns (null for invalid lines)."""
    valid_text = when(isnull("reason"), col("line_text"))
    return _with_typed_fields(
        lines_df.withColumn("reason", _rejection_reason(schema)), valid_text, schema
    )


def parse_valid_lines(
    lines_df: DataFrame, schema: StructType, ignored_reasons: Collection[str] = ()
) -> DataFrame:
    """Keep lines that are valid or fail for one of `ignored_reasons`, and add the parsed `schema` columns."""
    is_accepted = coalesce(_rejection_reason(schema), lit("")).isin(
        "", *ignored_reasons
    )
    return _with_typed_fields(lines_df.filter(is_accepted), col("line_text"), schema)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate lines from multiple extracts in one pass, each against its `extract_name` schema, and add `reason`."""
    reasons = [
        when(col("extract_name") == extract, _rejection_reason(BRONZE_SCHEMAS[table]))
        for table, extract in EXTRACT_NAMES.items()
    ]
    return lines_df.withColumn("reason", coalesce(*reasons))


def _with_typed_fields(
    lines_df: DataFrame, valid_text: Column, schema: StructType
) -> DataFrame:
    fields = {column: get("_fields", index) for index, column in enumerate(schema)}
    typed_columns = [
        when(field != "", field).cast(column.dataType).alias(column.name)
        for column, field in fields.items()
    ]
    return lines_df.withColumn("_fields", split(valid_text, ",")).select(
        *lines_df.columns, *typed_columns
    )


def _rejection_reason(schema: StructType) -> Column:
    """Return a line's rejection reason, or null if valid. The strictest pattern runs first, so most lines need one."""

    def matches(field_patterns: Iterable[str]) -> Column:
        return col("line_text").rlike(rf"\A{','.join(field_patterns)}\z")

    data_types = [column.dataType for column in schema]
    return (
        when(matches(map(field_pattern, data_types)), None)
        .when(
            matches(
                ANY_FIELD if data_type == TEXT else field_pattern(data_type)
                for data_type in data_types
            ),
            TOO_LONG,
        )
        .when(matches(ANY_FIELD for _ in data_types), BAD_VALUE)
        .otherwise(FIELD_COUNT)
    )
