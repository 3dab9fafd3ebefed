"""Detection and salting of hot keys, which have too many rows for a single task."""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from cupel.operators.sizes import estimate_size_bytes, get_input_bytes
from cupel.session import HOT_KEY_ROWS, get_setting, get_shuffle_partitions

# Salt buckets are several times smaller than a partition, so two hashing to the same partition don't cause skew.
_SALTS_PER_PARTITION = 4
# Target number of sampled rows for the smallest hot key.
_TARGET_SAMPLE_ROWS = 200
# Converts the hot key row threshold into a table size below which detection is skipped.
_TYPICAL_ROW_BYTES = 32
# Converts a table's input file size into a lower bound on its row count.
_MAX_ROW_BYTES = 256


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, each with the number of salt buckets needed to remove its skew.

    Hot keys only affect partitioning. Missing one hurts performance, never correctness.
    """

    slice_counts: Mapping[Hashable, int] = field(default_factory=dict)

    @classmethod
    def find(cls, rows: DataFrame, key: Column) -> "HotKeys":
        """Detect the hot keys of a single column or expression. See `HotKeyDetector`."""
        return HotKeyDetector(
            rows.select("*", key.alias("_probed")), "_probed"
        ).hot_keys("_probed")

    def __bool__(self) -> bool:
        return bool(self.slice_counts)

    def contain(self, key: Column) -> Column:
        """Return a boolean column, never null, indicating whether `key` is hot."""
        return _null_safe_isin(key, list(self.slice_counts))

    def by_slice_count(self) -> dict[int, list[Hashable]]:
        """Group the hot keys by their number of salt buckets."""
        keys_by_count = defaultdict(list)
        for value, count in self.slice_counts.items():
            keys_by_count[count].append(value)
        return keys_by_count

    def slices(self, key: Column) -> Column:
        """Return the number of salt buckets for `key`, which is 1 unless it is hot."""
        num_salts = lit(1)
        for count, values in self.by_slice_count().items():
            num_salts = when(_null_safe_isin(key, values), count).otherwise(num_salts)
        return num_salts

    def one_slice(self, key: Column) -> Column:
        """Return the salt for a row.

        The salt is derived from the row's input partition. This spreads even identical rows and, unlike a
        random salt, is deterministic across task retries.
        """
        return spark_partition_id() % self.slices(key)

    def every_slice(self, key: Column) -> Column:
        """Return a generator expression that replicates a row once for each salt of its key."""
        return explode(sequence(lit(0), self.slices(key) - 1))


class HotKeyDetector:
    """Lazily estimates the hot keys of several columns in a single pass.

    Null is treated as a regular key. A key is hot if it holds more than one salt bucket's share of the rows, so both
    the number of hot keys and the sample size are bounded by the number of buckets, regardless of table size.
    """

    def __init__(self, rows: DataFrame, *columns: str):
        self._rows = rows
        self._columns = columns

    def hot_keys(self, column: str) -> HotKeys:
        """Return the hot keys of the given column."""
        return HotKeys(self._slice_counts[column])

    @cached_property
    def _slice_counts(self) -> dict[str, dict[Hashable, int]]:
        df, spark = self._rows, self._rows.sparkSession
        salt_counts: dict[str, dict[Hashable, int]] = {
            column: {} for column in self._columns
        }
        min_hot_rows = max(get_setting(spark, HOT_KEY_ROWS), 1)
        if estimate_size_bytes(df) < min_hot_rows * _TYPICAL_ROW_BYTES:
            return salt_counts
        total_buckets = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
        min_bucket_rows = (get_input_bytes(df) or 0) / _MAX_ROW_BYTES / total_buckets
        fraction = min(1.0, _TARGET_SAMPLE_ROWS / max(min_hot_rows, min_bucket_rows))

        def build_key_struct(column: str) -> Column:
            values = (
                when(lit(name == column), col(name)).alias(name)
                for name in self._columns
            )
            return struct(lit(column).alias("_column"), *values)

        sample = df.select(*self._columns).sample(fraction, seed=0)
        # The empty column name yields a group that counts the whole sample, so it sorts first.
        keys = sample.select(
            inline(array(*map(build_key_struct, ["", *self._columns])))
        )
        counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("_seen"))
        candidates = counts.filter(col("_seen") > min_hot_rows * fraction).orderBy(
            desc("_seen"), "_column"
        )
        top_keys = candidates.limit(1 + total_buckets * len(self._columns)).collect()
        for row in top_keys[1:]:
            num_salts = row["_seen"] / max(
                top_keys[0]["_seen"] / total_buckets, min_hot_rows * fraction
            )
            if num_salts > 1:
                # Round up to a power of two: fewer distinct counts keep the CASE expression in `HotKeys.slices` short.
                salt_counts[row["_column"]][row[row["_column"]]] = 2 ** math.ceil(
                    math.log2(num_salts)
                )
        return salt_counts


def _null_safe_isin(key: Column, values: Sequence[Hashable]) -> Column:
    non_null_values = [value for value in values if value is not None]
    return when(key.isNull(), None in values).otherwise(key.isin(non_null_values))
