"""Register stored tables in the Spark catalog. All tables are external, so the catalog never deletes their files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import BooleanType

from cupel.operators.shaping import prepend_labels, union_by_name
from cupel.schemas import INT, TEXT, make_schema
from cupel.sources.folders import make_folder
from cupel.sources.scratch import create_literal_df
from cupel.sources.tables import ATTACHED_PART, Table

_VIEW, _EXTERNAL_TABLE = "VIEW", "EXTERNAL"

_COLUMN_LISTING_SCHEMA = make_schema(
    layer=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    ordinal=INT,
    data_type=TEXT,
    nullable=BooleanType(),
)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_sql_literal(location)}"
    )


def register_table(name: str, table: Table) -> None:
    """Point the catalog entry `name` at the current version of `table`. Dependent views pick up the change.

    A catalog table has a single location that users can write to, so attached data and data spanning multiple
    folders are registered as a view instead.
    """
    spark = table.spark
    parts = table.parts()
    current_type = _get_table_type(table.spark, name)
    target_type = _VIEW if len(parts) > 1 or ATTACHED_PART in parts else _EXTERNAL_TABLE
    if current_type not in (target_type, None):
        drop(spark, name)
    if target_type == _VIEW:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {_union_parts_sql(table, parts)}")
    elif current_type == target_type:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_table_location(table, parts)}")
    else:
        spark.sql(
            f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet LOCATION {_table_location(table, parts)}"
        )


def drop(spark: SparkSession, name: str) -> None:
    """Drop a view or external table if it exists. Managed tables are skipped, as the library doesn't own their data."""
    table_type = _get_table_type(spark, name)
    if table_type in (_VIEW, _EXTERNAL_TABLE):
        spark.sql(f"DROP {'VIEW' if table_type == _VIEW else 'TABLE'} {name}")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """List the tables and views in a database, excluding temporary views."""
    return [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not row.isTemporary
    ]


def describe_tables(spark: SparkSession, databases: Mapping[str, str]) -> DataFrame:
    """Return one row per column of every table and view in each layer's database, with the table's row count."""
    column_rows, count_dfs = [], []
    for layer, database in databases.items():
        for name in list_tables(spark, database):
            df = spark.table(f"{database}.`{name}`")
            count_dfs.append(
                prepend_labels(
                    df.agg(count("*").alias("row_count")), layer=layer, table_name=name
                )
            )
            column_rows += [
                (
                    layer,
                    name,
                    column.name,
                    ordinal,
                    column.dataType.simpleString(),
                    column.nullable,
                )
                for ordinal, column in enumerate(df.schema, start=1)
            ]
    return create_literal_df(spark, column_rows, _COLUMN_LISTING_SCHEMA).join(
        union_by_name(count_dfs), ["layer", "table_name"]
    )


def quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as a string literal, for SQL statements that can't be parameterized."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _table_location(table: Table, parts: Mapping[str, str]) -> str:
    if parts:
        (folder,) = parts.values()
        return quote_sql_literal(f"{table.data_folder}/{folder}")
    make_folder(table.spark, f"{table.folder}/empty")
    return quote_sql_literal(f"{table.folder}/empty")


def _union_parts_sql(table: Table, parts: Mapping[str, str]) -> str:
    paths = [parts[ATTACHED_PART]] if ATTACHED_PART in parts else []
    if owned_folders := [
        folder for label, folder in parts.items() if label != ATTACHED_PART
    ]:
        paths.append(f"{table.data_folder}/{{{','.join(owned_folders)}}}")
    return " UNION ALL ".join(
        f"SELECT {', '.join(table.schema.names)} FROM parquet.`{path}`"
        for path in paths
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
