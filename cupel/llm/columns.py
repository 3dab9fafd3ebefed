"""Column expressions for DataFrames with arbitrary extra columns and possibly duplicate or null ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)


def text_bytes(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns to distinguish different rows that share an id."""
    columns = [col("`" + name.replace("`", "``") + "`") for name in rows.columns]
    return xxhash64(
        *(column.cast("string") for column in columns),
        *(column.isNull() for column in columns),
    )


def row_key(documents: DataFrame) -> Column:
    """Build a non-null `row_key` column that is equal for duplicate rows and sorts by id, null ids last."""
    fields = (
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        row_hash(documents).alias("hash"),
    )
    return struct(*fields).alias("row_key")


def null_safe_key(column: str) -> Column:
    """Build a null-safe join key from `column`, so that nulls match each other."""
    return to_json(array(column))


def pack_row() -> Column:
    """Pack all columns into a single `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, /, **new_columns: Column) -> DataFrame:
    """Expand the struct built by `pack_row`, adding `new_columns` and overwriting columns of the same name."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
