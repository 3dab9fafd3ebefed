"""Shared test helpers."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.schemas import (
    ARCHIVE_NAME,
    ARCHIVE_SCHEMA,
    BRONZE_SCHEMAS,
    CHANGE_BATCH_NAMES,
    EXTRACT_NAMES,
)
from cupel.session import BROADCAST_BYTES, HOT_KEY_ROWS
from cupel.sources.scratch import create_literal_df

INPUT_SCHEMAS = {
    **BRONZE_SCHEMAS,
    **{batch: BRONZE_SCHEMAS[table] for table, batch in CHANGE_BATCH_NAMES.items()},
    ARCHIVE_NAME: ARCHIVE_SCHEMA,
}

# Force the large-table code paths on small test data: disable broadcast joins and split hot keys.
LARGE_TABLE_CONF = {
    BROADCAST_BYTES: "-1",
    HOT_KEY_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
MANY_TASKS_CONF = {
    **LARGE_TABLE_CONF,
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows and a StructType or DDL schema."""
    return create_literal_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each input table as Parquet and return the folder path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.pop(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def write_extracts(folder: Path, **lines_by_table: Iterable[str] | None) -> str:
    """Write CSV extracts and return the folder path. Unspecified tables get only a header; None omits the file."""
    folder.mkdir(parents=True)
    for name, extract in EXTRACT_NAMES.items():
        if (lines := lines_by_table.get(name, [])) is not None:
            text = "\r\n".join([",".join(BRONZE_SCHEMAS[name].names), *lines])
            (folder / f"{extract}.csv").write_bytes(text.encode())
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_result(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a relative tolerance."""
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True))
    actual_rows = row_multiset(
        zip(*(column.to_pylist() for column in actual.toArrow().columns), strict=True)
    )
    expected_rows = row_multiset(expected.fetchall())
    non_double_indices = [
        index for index, dtype in enumerate(types) if dtype != "double"
    ]
    extra, missing = (
        sorted(
            rows.elements(),
            key=lambda row: repr([row[index] for index in non_double_indices]),
        )
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    rows_match = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} unexpected rows, like {extra[:3]}, and {len(missing)} missing, like {missing[:3]}"


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition in the query's final stage."""
    return max(
        Counter(
            row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
        ).values()
    )


def _rows_approx_equal(left: Sequence, right: Sequence) -> bool:
    return all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-11)
        )
        for a, b in zip(left, right, strict=True)
    )
