"""DataFrame sizes, either estimated from plan statistics or measured in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# Per-field and per-row overhead of Spark's in-memory row format, excluding variable-length data.
_FIELD_BYTES = 8
_ROW_BYTES = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark derives from the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the total size of the DataFrame's input files, or None if the size of any input is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return size if size < df.sparkSession._jconf.defaultSizeInBytes() else None


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's `autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the DataFrame's uncompressed size by scanning its rows."""
    row_bytes = sum(
        map(_content_bytes, df.schema), lit(_ROW_BYTES + _FIELD_BYTES * len(df.schema))
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _content_bytes(column: StructField) -> Column:
    match column.dataType:
        case StringType() | BinaryType():
            return coalesce(octet_length(column.name), lit(0))
        case ArrayType(elementType=NumericType()):
            return coalesce(array_size(column.name) * _FIELD_BYTES, lit(0))
        case ArrayType(elementType=StructType() as struct_type) if all(
            map(_is_fixed_width, struct_type)
        ):
            # In addition to its fields, each struct needs an array slot and a null bitmap.
            return coalesce(
                array_size(column.name) * _FIELD_BYTES * (len(struct_type) + 2), lit(0)
            )
        case AtomicType():
            return lit(0)
    raise TypeError(f"can't measure the nested column {column.name}")


def _is_fixed_width(column: StructField) -> bool:
    return isinstance(column.dataType, NumericType | DateType)
