"""Exact percentiles computed from value counts, so no task has to hold all of a group's values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cupel.operators.ordering import add_running_total


def compute_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each named percentile per key: the smallest value whose cumulative share reaches that percentage.

    `histogram` has one row per key and value, with the frequency in `count_col`. It is read more than once,
    so it should be materialized.
    """
    cumulative = add_running_total(histogram, keys, [value_col], count_col)
    return cumulative.groupBy(*keys).agg(
        *(
            F.min(
                when(col("running") * 100 >= col("total") * percent, col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
