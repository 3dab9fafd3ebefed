"""Skew-safe window operations that never send a whole table or a whole hot key to a single task.

A standard window processes each group in one task. Here, oversized groups are range-partitioned by their sort
order. Each range is processed independently, and one summary row per range carries results across boundaries.

Every `order_by` is a list of columns sorted ascending with nulls first. Only identical rows should tie;
otherwise the result depends on how the input is partitioned.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from cupel.operators.skew import HotKeys
from cupel.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the partition ID in the upper bits and the row position in this many lower bits.
_POSITION_BITS = 33
_RANGE = "_range"


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, *extra_aggs: Column
) -> DataFrame:
    """Return the first row for each key, along with any additional aggregates in `extra_aggs`.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    sort_cols = [
        column if isinstance(column, str) else column.alias(f"_by_{i}")
        for i, column in enumerate(order_by)
    ]
    used_cols = {*keys, *(column for column in order_by if isinstance(column, str))}
    other_cols = [name for name in df.columns if name not in used_cols]
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*sort_cols, *other_cols)).alias("_first"), *extra_aggs
    )
    extra_cols = first_rows.columns[len(keys) + 1 :]
    return first_rows.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns),
        *extra_cols,
    )


def add_row_number(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a consecutive global row number, equivalent to ROW_NUMBER without PARTITION BY.

    Rows are sorted globally and materialized with their position within each partition. Adding the row counts
    of the preceding partitions gives the row number without another shuffle.
    """
    # Breaking ties by input partition ID lets a long run of identical rows span several range partitions.
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    indexed_df = materialize(
        sorted_df.select(monotonically_increasing_id().alias("_place"), *df.columns)
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    partition_offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    row_number = partition_offset + col("_place") % 2**_POSITION_BITS
    return indexed_df.select(row_number.alias(output_col), *df.columns)


def add_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, weight: Column | str
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of the non-null `weight`, and `total`, its sum over the group.

    If `keys` is empty, the whole table is treated as one group.
    """
    partitioned_df, oversized_df = _range_partition_groups(df, keys, order_by)
    range_window = Window.partitionBy(*keys, _RANGE).orderBy(*order_by)
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    totals_df = partitioned_df.withColumns(
        {
            "running": F.sum(weight).over(range_window.rowsBetween(*cumulative_frame)),
            "total": F.sum(weight).over(range_window.rowsBetween(*full_frame)),
        }
    )
    if oversized_df is not None:
        group_window = Window.partitionBy(*keys).orderBy(_RANGE)
        summaries = oversized_df.groupBy(*keys, _RANGE).agg(
            F.sum(weight).alias("_weight")
        )
        summaries = summaries.withColumns(
            {
                "_before": F.sum("_weight").over(
                    group_window.rowsBetween(*cumulative_frame)
                )
                - col("_weight"),
                "_total": F.sum("_weight").over(group_window.rowsBetween(*full_frame)),
            }
        )
        totals_df = _join_summaries(totals_df, summaries, keys).withColumns(
            {
                "running": col("running") + coalesce("_before", lit(0)),
                "total": coalesce("_total", "total"),
            }
        )
    return totals_df.select(*df.columns, "running", "total")


def add_row_number_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key as `output_col`. Null keys form one group."""
    return add_running_total(df, keys, order_by, lit(1)).select(
        *df.columns, col("running").alias(output_col)
    )


def add_lead_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the next row's `value_col` within each key as `output_col`, or null for the last row."""
    partitioned_df, oversized_df = _range_partition_groups(df, keys, order_by)
    # Wrap the value in a struct to distinguish a null value in the next row from there being no next row.
    value_struct = struct(value_col)
    next_struct = col("_next")
    lead_df = partitioned_df.withColumn(
        "_next",
        lead(value_struct).over(Window.partitionBy(*keys, _RANGE).orderBy(*order_by)),
    )
    if oversized_df is not None:
        first_values = oversized_df.groupBy(*keys, _RANGE).agg(
            min_by(value_struct, struct(*order_by)).alias("_head")
        )
        summaries = first_values.withColumn(
            "_next_head", lead("_head").over(Window.partitionBy(*keys).orderBy(_RANGE))
        )
        lead_df = _join_summaries(lead_df, summaries, keys)
        next_struct = coalesce("_next", "_next_head")
    return lead_df.select(*df.columns, next_struct[value_col].alias(output_col))


def _range_partition_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> tuple[DataFrame, DataFrame | None]:
    """Return all rows tagged with a range ID, and the rows of oversized groups (None if there are none)."""
    if not keys:
        partitioned_df = _materialize_range_partitions(df, order_by)
        return partitioned_df, partitioned_df
    key_hash = xxhash64(*keys)
    hot_keys = HotKeys.find(df, key_hash)
    single_range_df = df.withColumn(_RANGE, lit(0))
    if not hot_keys:
        return single_range_df, None
    oversized_df = _materialize_range_partitions(
        df.filter(hot_keys.contain(key_hash)), [*keys, *order_by]
    )
    return (
        single_range_df.filter(~hot_keys.contain(key_hash)).unionByName(oversized_df),
        oversized_df,
    )


def _materialize_range_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    # Spark picks range boundaries by sampling, so materialize to give every consumer the same boundaries.
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    return materialize(
        partitioned_df.select(*df.columns, spark_partition_id().alias(_RANGE))
    )


def _join_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join the range summaries, which have at most one row per shuffle partition plus one per hot key."""
    join_keys = [*keys, _RANGE]
    renamed = summaries.withColumnsRenamed({name: f"_of_{name}" for name in join_keys})
    join_condition = [col(name).eqNullSafe(col(f"_of_{name}")) for name in join_keys]
    return df.join(broadcast(renamed), join_condition, "left")
