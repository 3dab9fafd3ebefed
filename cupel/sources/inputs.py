"""Readers for a data folder's Parquet tables: raw CRM and ERP data, the CRM change batch, and archived extracts."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.schemas import (
    ARCHIVE_NAME,
    ARCHIVE_SCHEMA,
    BRONZE_SCHEMAS,
    CHANGE_BATCH_NAMES,
    TABLES,
)

# Jobs that read a data folder never use the system clock, so reruns are deterministic. By default, they treat
# the folder as a snapshot taken at this time, with its change batch arriving one day later.
SNAPSHOT_TIME = datetime(2025, 1, 1)
SNAPSHOT_DAY = SNAPSHOT_TIME.date()
BATCH_TIME = SNAPSHOT_TIME + timedelta(days=1)

Layer = Mapping[str, DataFrame]


class LazyLayer(Layer):
    """A mapping of table names to DataFrames, each loaded on first access and then reused."""

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        table_names: Sequence[str] = TABLES,
    ):
        self._open_table = load_table
        self._names = table_names
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_bronze(spark: SparkSession, data_dir: str) -> Layer:
    """Read the six raw tables."""
    return LazyLayer(
        lambda table: _read_table(spark, data_dir, table, BRONZE_SCHEMAS[table])
    )


def read_changes(spark: SparkSession, data_dir: str) -> Layer:
    """Read the CRM change batch for customers, products and sales, keyed by target table name."""
    return LazyLayer(
        lambda table: _read_table(
            spark, data_dir, CHANGE_BATCH_NAMES[table], BRONZE_SCHEMAS[table]
        ),
        tuple(CHANGE_BATCH_NAMES),
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, with one row per line."""
    return _read_table(spark, data_dir, ARCHIVE_NAME, ARCHIVE_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
