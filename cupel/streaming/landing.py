"""Helpers to read a landing folder as a stream, run streaming queries, and replay stored rows as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cupel.session import limit_task_size
from cupel.sources.folders import list_names, make_folder, move
from cupel.sources.scratch import new_scratch_path

# State is never evicted and would outgrow the heap, so default to RocksDB unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition retains this buffer between micro-batches. The default of 64 MB adds up to gigabytes per executor.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


def read_landing(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` recursively, in micro-batches of about `batch_bytes` if given."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(folder)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a query, or resume it from `checkpoint`. Its sink tables must never be used with another checkpoint."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        # The query copies the session config at startup, so the defaults can be unset afterwards.
        return writer.option("checkpointLocation", checkpoint).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, batch_rows: int = 0
) -> None:
    """Process all data that has arrived since the query last ran, in tasks of bounded size, then stop.

    A new checkpoint gets enough state partitions for micro-batches of `batch_rows`. That count cannot change later.
    """
    with limit_task_size(spark, batch_rows):
        start(spark, writer.trigger(availableNow=True), checkpoint).awaitTermination()


def replay_as_stream(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Split `df` randomly into batches and feed them to a streaming query, restarting it after the first batch."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    staging_dir = f"{folder}/waiting"
    landing_dir = f"{folder}/landing"
    df.withColumn("arrival", floor(rand(seed=0) * num_batches)).write.partitionBy(
        "arrival"
    ).parquet(staging_dir)
    make_folder(spark, landing_dir)
    batches = list_names(spark, staging_dir)
    for run_batches in (batches[:1], batches[1:]):
        query = start(
            spark,
            build_writer(read_landing(spark, landing_dir, df.schema)),
            f"{folder}/checkpoint",
        )
        try:
            for name in run_batches:
                move(spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}")
                query.processAllAvailable()
        finally:
            query.stop()
