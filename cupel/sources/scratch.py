"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.sources.folders import OwnFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maps each shared folder used so far to this application's scratch subfolder in it.
_application_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return _new_folder(spark, prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame that reads the stored result.

    Like a checkpoint, this truncates the lineage. Using Parquet also provides real size statistics for join
    planning and allows column pruning in later steps.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so that it can be used in every streaming micro-batch."""
    folder = _new_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints the result of each loop iteration, then deletes the previous checkpoint it was derived from."""

    def __init__(self) -> None:
        self._latest: OwnFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`. The DataFrame returned by the previous call is no longer readable afterwards."""
        previous_folder, self._latest = self._latest, _new_folder(
            rows.sparkSession, "stage"
        )
        materialized_df = _write_and_read(rows, self._latest.path)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as load steps, that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _new_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        folder = OwnFolder(spark, shared_folder, "cupel")
        folder.remove_at_exit()
        _application_folders[shared_folder] = folder.path
    return OwnFolder(spark, _application_folders[shared_folder], prefix)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
