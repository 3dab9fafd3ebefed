"""Compare frequent pairs and itemsets with a brute-force reference, using baskets above and below the size limit."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cupel.baskets.itemsets import find_frequent_itemsets
from cupel.baskets.pairs import Baskets
from cupel.session import override_settings
from tests.support import LARGE_TABLE_CONF, row_multiset, create_df

_RNG = random.Random(0)
BASKET_ITEMS = [
    _RNG.choices("abcdefghijkl", range(1, 13), k=size)
    for size in [1, 2, 3, 4] * 8 + [7, 9, 12, 20, 40, 60]
]


@pytest.fixture
def lines(spark):
    rows = [
        (str(basket), item)
        for basket, items in enumerate(BASKET_ITEMS)
        for item in items
    ]
    return create_df(spark, rows, "basket string, item string")


def reference_frequent_itemsets(sizes, min_count):
    subsets = (
        itertools.combinations(sorted(set(items)), size)
        for items in BASKET_ITEMS
        for size in sizes
    )
    return [
        (subset, count)
        for subset, count in Counter(itertools.chain(*subsets)).items()
        if count >= min_count
    ]


@pytest.mark.parametrize(
    ("ordinary_lines", "least"), [(100, 3), (4, 1), (4, 3), (1, 10)]
)
def test_pair_counts_are_exact(lines, ordinary_lines, least):
    baskets = Baskets.gather(lines, ordinary_lines)
    assert baskets.count() == len(BASKET_ITEMS)
    assert row_multiset(baskets.item_counts()) == row_multiset(
        (*item, count) for item, count in reference_frequent_itemsets([1], 1)
    )
    assert row_multiset(baskets.frequent_pairs(least)) == row_multiset(
        (*pair, count) for pair, count in reference_frequent_itemsets([2], least)
    )


@pytest.mark.parametrize(
    ("ordinary_lines", "least", "one_in", "threshold"),
    [(100, 3, 1000, 3), (3, 2, 10, 4)],
)
def test_finds_frequent_itemsets_of_every_size(
    lines, ordinary_lines, least, one_in, threshold
):
    expected = reference_frequent_itemsets(range(2, 13), threshold)
    assert max(len(subset) for subset, _ in expected) > 3
    assert row_multiset(
        find_frequent_itemsets(lines, least, one_in, ordinary_lines)
    ) == row_multiset(expected)


def test_counts_oversized_basket_without_materializing_all_pairs(spark):
    huge_df = spark.range(50_000).select(
        lit("huge").alias("basket"), col("id").alias("item")
    )
    small_df = create_df(
        spark, itertools.product("xy", (3, 7)), "basket string, item bigint"
    )
    assert row_multiset(
        Baskets.gather(huge_df.union(small_df)).frequent_pairs(3)
    ) == row_multiset([(3, 7, 3)])


def test_itemset_counts_are_exact_when_large_orders_share_a_bundle(spark):
    bundle = list("uvwxyz")
    orders = [
        [
            *bundle,
            *(f"rare{order_id}-{index}" for index in range(30)),
            f"group{order_id % 3}",
        ]
        for order_id in range(90)
    ]
    rows = [
        (str(order_id), item) for order_id, items in enumerate(orders) for item in items
    ]
    subsets = [
        subset
        for size in range(1, 7)
        for subset in itertools.combinations(bundle, size)
    ]
    expected = [(subset, 90) for subset in subsets if len(subset) > 1]
    expected += [
        ((f"group{group_id}", *subset), 30)
        for subset in subsets
        for group_id in range(3)
    ]
    with override_settings(spark, LARGE_TABLE_CONF):
        assert row_multiset(
            find_frequent_itemsets(
                create_df(spark, rows, "basket string, item string"), 3, 1000
            )
        ) == row_multiset(expected)
