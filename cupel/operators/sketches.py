"""Fixed-size, mergeable sketches for approximate aggregation without shuffling the raw values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    spark_partition_id,
    when,
    xxhash64,
)

# 2 ** 14 HyperLogLog buckets take 16 KB at most and give a standard error of 0.8 percent.
_BUCKET_BITS = 14
_MERGE_GROUPS = 256


def distinct_sketch(col_name: str) -> Column:
    """Aggregate the distinct non-null values of a column of any type into a HyperLogLog sketch."""
    # Hash first to support dates and empty strings, which the sketch would otherwise reject or skip.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _BUCKET_BITS
    )


def merge_group() -> Column:
    """Return the first-stage grouping key of a two-stage merge, so no task receives a sketch from every scan task."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
