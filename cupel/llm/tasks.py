"""Helpers for running the library's Python code in Spark tasks, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cupel.sources.folders import write_file
from cupel.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Flush results to Spark after processing about this many bytes of input.
_FLUSH_BYTES = 1 << 20

# Spark's 64 MiB default suits narrow rows. Text batches reach it, and each task then holds several off-heap copies.
_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with `mapInArrow`, preparing the session first."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    spark: SparkSession, func: Callable[..., Any], result_type: str, *columns: Column
) -> Column:
    """Apply `func` to each row's `columns` in an Arrow UDF, for work that is vectorized within a single text.

    The first column is the text or array to process and must not be null. Arrays are passed as NumPy arrays.
    """
    _prepare_session(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results, input_size = [], 0
            for row in zip(*batch.flatten(), strict=True):
                args = [_to_python_value(value) for value in row]
                results.append(func(*args))
                input_size += len(args[0])
                if input_size >= _FLUSH_BYTES:
                    yield pa.array(results, arrow_type)
                    results, input_size = [], 0
            if results:
                yield pa.array(results, arrow_type)

    return apply(
        struct(
            *(column.alias(f"argument_{index}") for index, column in enumerate(columns))
        )
    )


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless it is already configured, and ship the package to the executors."""
    if spark.conf.get(_BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_KEY, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not need to be installed on them."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = new_scratch_path(spark, "library") + ".zip"
    write_file(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)
    _shipped_app_ids.add(context.applicationId)


def _to_python_value(value: pa.Scalar) -> Any:
    if isinstance(value, pa.ListScalar) and value.is_valid:
        return value.values.drop_null().to_numpy()
    return value.as_py()
