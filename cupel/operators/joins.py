"""Skew-aware joins that broadcast only tables known to be small and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from cupel.operators.sizes import (
    estimate_size_bytes,
    get_input_bytes,
    measure_size_bytes,
    is_auto_broadcastable,
)
from cupel.operators.skew import HotKeys, HotKeyDetector
from cupel.session import BROADCAST_BYTES, get_setting, get_shuffle_partitions
from cupel.sources.scratch import materialize

# Skip measuring a table whose estimated size exceeds this multiple of the broadcast limit.
_OVERSIZE_FACTOR = 16
# Files of this size yield a broadcast of a few MB. Narrow rows take about 7x their on-disk size in a hash table.
_TINY_TABLE_BYTES = 256 * 1024


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    keys_like: DataFrame | HotKeyDetector | None = None,
) -> DataFrame:
    """Perform a skew-safe left or inner join, equivalent to `rows.join(table, key, how)`.

    A small `table` is broadcast, which avoids shuffling `rows`. Otherwise the hot keys on each side are salted,
    and the other side's rows with those keys are replicated for every salt value.

    Choosing a strategy costs an extra scan of the inputs, so `table` should be materialized or cheap to compute.
    If `rows` is expensive, pass as `keys_like` a cheaper DataFrame with the same key distribution, or a
    `HotKeyDetector` shared by several lookups.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or an inner join, not {how!r}")
    detector = (
        keys_like
        if isinstance(keys_like, HotKeyDetector)
        else HotKeyDetector(rows if keys_like is None else keys_like, key)
    )
    if is_auto_broadcastable(table):
        return rows.join(table, key, how)
    size = estimate_size_bytes(table)
    limit = get_setting(rows.sparkSession, BROADCAST_BYTES)
    should_measure = min(size, get_input_bytes(table) or 0) <= limit * _OVERSIZE_FACTOR
    if should_measure and (size := measure_size_bytes(table)) <= limit:
        return rows.join(broadcast(table), key, how)
    table = table.filter(col(key).isNotNull())
    # A shuffle hash join avoids sorting, provided each partition of the table fits in memory.
    join_hint = (
        "shuffle_hash"
        if should_measure and size <= limit * get_shuffle_partitions(rows.sparkSession)
        else "merge"
    )
    return _salted_join(
        rows,
        table,
        key,
        how,
        join_hint,
        detector.hot_keys(key),
        HotKeys.find(table, col(key)),
    )


def lookup_join_all(
    rows: DataFrame, tables: Sequence[DataFrame], key: str
) -> DataFrame:
    """Apply a left `lookup_join` to each of `tables` on the same key, detecting hot keys in `rows` at most once."""
    detector = HotKeyDetector(rows, key)
    for table in tables:
        rows = lookup_join(rows, table, key, keys_like=detector)
    return rows


def shuffle_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, keys_like: DataFrame | None = None
) -> DataFrame:
    """Left join a table that has one row per key and grows with the data, so its size isn't worth measuring.

    Only a tiny table is broadcast, however high the session's threshold is. Broadcasts stay in memory after the
    join, so they accumulate in iterative algorithms.
    """
    if is_auto_broadcastable(table) and estimate_size_bytes(table) <= _TINY_TABLE_BYTES:
        return rows.join(table, key, "left")
    hot_keys = HotKeys.find(rows if keys_like is None else keys_like, col(key))
    return _salted_join(
        rows,
        table.filter(col(key).isNotNull()),
        key,
        "left",
        "merge",
        hot_keys,
        HotKeys(),
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's measured size is within the broadcast limit."""
    return measure_size_bytes(table) <= get_setting(table.sparkSession, BROADCAST_BYTES)


def flag_key_exists(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    flag_col: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's `key` exists in `parents`. Null keys never match."""
    parent_keys = materialize(parents.select(key).distinct()).withColumn(
        flag_col, lit(True)
    )
    return lookup_join(rows, parent_keys, key, keys_like=keys_like).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def not_in(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `parents`, with SQL NOT IN semantics (a null-aware anti join).

    A null key in `parents` gives an empty result, and an empty `parents` keeps all rows. Unlike Spark's
    built-in NOT IN, this does not broadcast `parents` regardless of its size.
    """
    parent_keys = materialize(parents.select(key).distinct())
    key_count, non_null_count = parent_keys.agg(count("*"), count(key)).first()
    if key_count == 0:
        return rows
    if non_null_count < key_count:
        return rows.filter(lit(False))
    joined = lookup_join(
        rows.filter(col(key).isNotNull()),
        parent_keys.withColumn("_matched", lit(True)),
        key,
    )
    return joined.filter(col("_matched").isNull()).select(*rows.columns)


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, date_col: str, start_col: str
) -> DataFrame:
    """Left join each event to its key's latest version whose `start_col` is on or before the event's `date_col`.

    There must be at most one version per key and day, which bounds the length of a key's history. Each event
    binary searches that history as a single array, which avoids sorting events or joining them to every version.
    """
    version = struct(
        start_col, *(name for name in versions.columns if name not in (key, start_col))
    )
    timeline = sort_array(collect_list(version)).alias("_timeline")
    timelines = materialize(
        versions.dropna(subset=[key, start_col]).groupBy(key).agg(timeline)
    )
    max_versions = timelines.agg(F.max(F.size("_timeline"))).first()[0] or 0

    # `_index` tracks the latest version found so far that starts on or before the event date.
    joined = lookup_join(events, timelines, key).withColumn("_index", lit(-1))
    for bit in reversed(range(max_versions.bit_length())):
        next_index = col("_index") + 2**bit
        has_started = get("_timeline", next_index)[start_col] <= col(date_col)
        joined = joined.withColumn(
            "_index", when(has_started, next_index).otherwise(col("_index"))
        )
    return joined.withColumn("_version", get("_timeline", "_index")).select(
        *events.columns, "_version.*"
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    join_hint: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    join_key, salt_cols = col(key), []
    if left_hot_keys:
        salt_cols.append("_row_slice")
        rows = rows.withColumn("_row_slice", left_hot_keys.one_slice(join_key))
        table = table.withColumn("_row_slice", left_hot_keys.every_slice(join_key))
    if right_hot_keys:
        salt_cols.append("_table_slice")
        table = table.withColumn("_table_slice", right_hot_keys.one_slice(join_key))
        rows = rows.withColumn("_table_slice", right_hot_keys.every_slice(join_key))
    joined = rows.join(
        table.withColumn("_found", lit(True)).hint(join_hint), [key, *salt_cols], how
    )
    if right_hot_keys:
        # A key that is hot in `table` always has matches, so drop replicas that only hit an empty salt bucket.
        joined = joined.filter(
            col("_found").isNotNull() | ~right_hot_keys.contain(join_key)
        )
    return joined.drop("_found", *salt_cols)
