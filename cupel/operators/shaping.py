"""Helpers for combining and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cupel.session import partition_count_for_rows


def prepend_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_by_key(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames that have one row per key and disjoint value columns. Unlike in a join, null keys match."""
    combined_df = union_by_name(dfs)
    return combined_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in combined_df.columns if name not in keys)
    )


def repartition_for_fanout(
    df: DataFrame, *partition_cols: str, held_rows: int = 0
) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Adaptive query execution sizes tasks by input, so it would coalesce a small input with a large output into one task.
    If the step holds a total of `held_rows` in memory, the partition count is raised to bound the rows per task.
    """
    return df.repartition(
        partition_count_for_rows(df.sparkSession, held_rows), *partition_cols
    )
