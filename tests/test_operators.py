"""Tests comparing the generic operators with plain Python, on data with hot keys, null keys, ties and duplicates."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from cupel.operators.components import connected_components
from cupel.operators.joins import as_of_join, flag_key_exists, lookup_join, not_in
from cupel.operators.ordering import (
    get_first_per_key,
    add_lead_per_key,
    add_row_number,
    add_row_number_per_key,
    add_running_total,
)
from cupel.operators.quantiles import compute_percentiles
from cupel.operators.similarity import find_similar_text_pairs
from cupel.operators.sizes import measure_size_bytes
from cupel.operators.skew import HotKeys
from cupel.session import BROADCAST_BYTES, override_settings
from tests.support import (
    LARGE_TABLE_CONF,
    row_multiset,
    executed_plan,
    create_df,
    max_partition_rows,
)


def generate_skewed_pairs(count, seed):
    """Generate (key, value) pairs where a third are duplicates of one row and about a sixth have a null key."""
    rng = random.Random(seed)
    keys = [None] * 10 + list(range(30))
    values = [None, *range(12)]
    return [
        (0, 5) if index % 3 == 0 else (rng.choice(keys), rng.choice(values))
        for index in range(count)
    ]


def nulls_first_key(row):
    return [(value is not None, value) for value in row]


def sorted_values_by_key(rows):
    groups = defaultdict(list)
    for key, value in sorted(rows, key=nulls_first_key):
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_regular_join(spark, any_size, how):
    df = create_df(spark, generate_skewed_pairs(300, 1), "key int, a int")
    lookup_df = create_df(spark, generate_skewed_pairs(45, 2), "key int, b int")
    assert row_multiset(lookup_join(df, lookup_df, "key", how)) == row_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_broadcasts_only_when_measured_size_is_within_threshold(spark):
    df = create_df(spark, [("a",)], "key string")
    lookup_df = create_df(spark, [("a", "é" * 100)], "key string, text string")
    size_bytes = measure_size_bytes(lookup_df)
    assert size_bytes > 200
    for threshold, is_broadcast in ((size_bytes, True), (size_bytes - 1, False)):
        with override_settings(
            spark, {**LARGE_TABLE_CONF, BROADCAST_BYTES: str(threshold)}
        ):
            assert (
                "BroadcastHashJoin" in executed_plan(lookup_join(df, lookup_df, "key"))
            ) == is_broadcast


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_split_across_partitions(spark, hot_key):
    id_col = col("id")
    skewed_df = spark.range(30_000, numPartitions=32).withColumn(
        "key", when(id_col % 3 == 0, hot_key).otherwise(id_col)
    )
    uniform_df = spark.range(30_000).select(id_col.alias("key"), id_col.alias("since"))
    partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, {**LARGE_TABLE_CONF, **partition_conf}):
        assert max_partition_rows(lookup_join(skewed_df, uniform_df, "key")) < 3000
        assert max_partition_rows(lookup_join(uniform_df, skewed_df, "key")) < 3000
        assert (
            max_partition_rows(
                add_row_number_per_key(skewed_df, ["key"], ["id"], "rank")
            )
            < 3000
        )
        assert (
            max_partition_rows(as_of_join(skewed_df, uniform_df, "key", "id", "since"))
            < 3000
        )


def test_hot_key_slice_counts_are_proportional_to_row_counts(spark):
    keys_df = spark.range(300_000).select(
        expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 > 1 THEN id END AS key")
    )
    hot_keys = HotKeys.find(keys_df, col("key"))
    assert hot_keys.slice_counts.keys() == {-1, None}
    assert hot_keys.slice_counts[-1] == 2 * hot_keys.slice_counts[None]


@pytest.mark.parametrize(
    ("parents", "expected"),
    [(["a", "a"], ["b", "b"]), (["a", None], []), ([], ["a", "b", "b", None])],
)
def test_not_in_treats_null_as_unknown(spark, parents, expected):
    child_df = create_df(spark, zip(["a", "b", "b", None]), "key string")
    assert row_multiset(
        not_in(child_df, create_df(spark, zip(parents), "key string"), "key")
    ) == row_multiset(zip(expected))


def test_flag_key_exists_does_not_duplicate_rows_or_match_nulls(spark):
    child_df = create_df(spark, zip([1, 2, None]), "key int")
    parent_df = create_df(spark, zip([1, 1, None]), "key int")
    assert row_multiset(
        flag_key_exists(child_df, parent_df, "key", "known")
    ) == row_multiset([(1, True), (2, False), (None, False)])


def test_as_of_join_matches_latest_version_at_or_before_event_time(spark, any_size):
    events = generate_skewed_pairs(300, 3)
    versions = sorted(set(generate_skewed_pairs(90, 4)), key=nulls_first_key)

    def find_latest_start(key, time):
        starts = [
            start
            for version_key, start in versions
            if version_key == key and None not in (key, start, time)
        ]
        return max((start for start in starts if start <= time), default=None)

    input_dfs = create_df(spark, events, "key int, time int"), create_df(
        spark, versions, "key int, start int"
    )
    assert row_multiset(as_of_join(*input_dfs, "key", "time", "start")) == row_multiset(
        (*event, find_latest_start(*event)) for event in events
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    rows = generate_skewed_pairs(500, 5)
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_number(
            create_df(spark, rows, "a int, b int").repartition(partitions),
            ["a", "b"],
            "n",
            start=10,
        )
    assert row_multiset(numbered_df) == row_multiset(
        (number, *row)
        for number, row in enumerate(sorted(rows, key=nulls_first_key), start=10)
    )


def test_get_first_per_key_keeps_first_row_in_sort_order(spark):
    rows = generate_skewed_pairs(300, 6)
    first_df = get_first_per_key(
        create_df(spark, rows, "key int, value int"),
        ["key"],
        ["value"],
        F.count("*").alias("seen"),
    )
    assert row_multiset(first_df) == row_multiset(
        (key, values[0], len(values))
        for key, values in sorted_values_by_key(rows).items()
    )


def test_row_numbers_continue_across_range_partitions_of_hot_key(spark, any_size):
    rows = generate_skewed_pairs(400, 7)
    ranked_df = add_row_number_per_key(
        create_df(spark, rows, "key int, value int"), ["key"], ["value"], "rank"
    )
    groups = sorted_values_by_key(rows).items()
    assert row_multiset(ranked_df) == row_multiset(
        (key, value, rank)
        for key, values in groups
        for rank, value in enumerate(values, 1)
    )


def test_lead_continues_across_range_partitions_of_hot_key(spark, any_size):
    rows = generate_skewed_pairs(400, 8)
    lead_df = add_lead_per_key(
        create_df(spark, rows, "key int, value int"),
        ["key"],
        ["value"],
        "value",
        "next",
    )
    groups = sorted_values_by_key(rows).items()
    assert row_multiset(lead_df) == row_multiset(
        (key, *pair)
        for key, values in groups
        for pair in itertools.pairwise([*values, None])
    )


def test_running_total_without_partition_keys(spark):
    weights = random.Random(9).choices(range(-5, 20), k=200)
    totals_df = add_running_total(
        create_df(spark, enumerate(weights), "place int, weight int"),
        [],
        ["place"],
        "weight",
    )
    assert row_multiset(totals_df) == row_multiset(
        zip(
            range(200),
            weights,
            itertools.accumulate(weights),
            itertools.repeat(sum(weights)),
        )
    )


def test_percentiles_are_exact(spark, any_size):
    rows = [row for row in generate_skewed_pairs(400, 10) if row[1] is not None]
    percentiles = {"median": 50, "high": 95}
    histogram_df = create_df(
        spark,
        ((*row, count) for row, count in Counter(rows).items()),
        "key int, value int, count int",
    )
    assert row_multiset(
        compute_percentiles(histogram_df, ["key"], "value", "count", percentiles)
    ) == row_multiset(
        (
            key,
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in sorted_values_by_key(rows).items()
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain_nodes = random.Random(11).sample(range(1000, 1300), 300)
    star_edges = [(50, leaf) for leaf in range(-20, 100)]
    edges = [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        (500, 501),
        (501, 500),
        (9999, 9999),
    ]
    components = [range(1000, 1300), range(-20, 100), range(500, 502)]
    expected = row_multiset(
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    )
    assert (
        row_multiset(
            connected_components(create_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


@pytest.mark.parametrize("prefix", [0, 2])
def test_find_similar_text_pairs_matches_brute_force(spark, prefix):
    texts = sorted(
        "".join(letters)
        for length in range(2, 5)
        for letters in itertools.product("ab😀", repeat=length)
    )

    def get_deletion_variants(text):
        return {
            text[:index] + text[index + 1 :] for index in range(prefix, len(text) + 1)
        }

    pairs_df = find_similar_text_pairs(
        create_df(spark, zip(texts * 2), "text string"), "text", prefix
    )
    assert row_multiset(pairs_df) == row_multiset(
        (a, b)
        for a, b in itertools.combinations(texts, 2)
        if get_deletion_variants(a) & get_deletion_variants(b)
    )
