"""Exact co-occurrence counts for item pairs, without enumerating the pairs of very large baskets.

A regular basket has a bounded number of items, so its pairs are counted directly. For oversized baskets, each
item's few largest are deferred. A frequent pair appears in more baskets than are deferred, so it is still generated
as a candidate from the others, and the deferred baskets are only probed for both of its items. This is the
prefix filter used in set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
)

from cupel.functions.text import normalize_key
from cupel.operators.joins import lookup_join
from cupel.operators.ordering import add_row_number_per_key
from cupel.operators.shaping import repartition_for_fanout
from cupel.sources.scratch import materialize

MAX_REGULAR_BASKET_LINES = 256
_MAX_DEFERRED = 8


def to_basket_items(sales: DataFrame) -> DataFrame:
    """Map raw or clean sales lines to `basket` (the order) and `item` (the product), dropping rows with nulls."""
    return sales.select(
        col("sls_ord_num").alias("basket"), normalize_key("sls_prd_key").alias("item")
    ).dropna()


@dataclass(frozen=True)
class Baskets:
    """Baskets with deduplicated items, split by size.

    `ordinary` has one row per regular basket, with its sorted `items`. `oversized` has one row per `basket` and
    `item`, with the basket's size in `lines`, so that no task has to hold a very large basket in memory.
    """

    ordinary: DataFrame
    oversized: DataFrame

    @classmethod
    def gather(
        cls, basket_items: DataFrame, max_lines: int = MAX_REGULAR_BASKET_LINES
    ) -> "Baskets":
        """Build and materialize baskets from (`basket`, `item`) rows, which may contain duplicates."""
        sizes = basket_items.groupBy("basket").agg(F.count("*").alias("lines"))
        large_baskets = materialize(sizes.filter(col("lines") > max_lines))
        if large_baskets.isEmpty():
            oversized = basket_items.filter(lit(False)).withColumn("lines", lit(0))
        else:
            with_sizes = lookup_join(basket_items, large_baskets, "basket")
            oversized = materialize(with_sizes.dropna(subset="lines").distinct())
            basket_items = with_sizes.filter(isnull("lines"))
        regular = basket_items.groupBy("basket").agg(
            sort_array(collect_set("item")).alias("items")
        )
        return cls(materialize(regular.select("items")), oversized)

    def count(self) -> int:
        """Return the total number of baskets."""
        return (
            self.ordinary.count() + self.oversized.select("basket").distinct().count()
        )

    def item_counts(self) -> DataFrame:
        """Return each `item` with the number of `baskets` that contain it."""
        items = self.ordinary.select(explode("items").alias("item")).union(
            self.oversized.select("item")
        )
        return materialize(items.groupBy("item").agg(F.count("*").alias("baskets")))

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return the item pairs `a` < `b` found in at least `min_baskets` baskets, with that count as `baskets`."""
        pairs = self.ordinary.select(
            "items", posexplode("items").alias("index", "a")
        ).select(
            "a", explode(F.slice("items", col("index") + 2, size("items"))).alias("b")
        )
        counts = (
            _count_pairs(pairs)
            if self.oversized.isEmpty()
            else self._count_with_oversized(pairs, min_baskets)
        )
        return materialize(counts.filter(col("baskets") >= min_baskets))

    def _count_with_oversized(
        self, regular_pairs: DataFrame, min_baskets: int
    ) -> DataFrame:
        max_deferred = min(min_baskets - 1, _MAX_DEFERRED)
        ranked = materialize(
            add_row_number_per_key(
                self.oversized, ["item"], [-col("lines"), "basket"], "rank"
            )
        )
        deferred = ranked.filter(col("rank") <= max_deferred)
        prefix = ranked.filter(col("rank") > max_deferred)

        prefix_pairs = lookup_join(
            repartition_for_fanout(_select_pair_side(prefix, "a"), "a"),
            _select_pair_side(prefix, "b"),
            "basket",
            "inner",
        )
        counts = _count_pairs(
            regular_pairs.union(
                prefix_pairs.filter(col("a") < col("b")).select("a", "b")
            )
        )
        candidates = materialize(
            counts.filter(col("baskets") + max_deferred >= min_baskets)
        )

        # Add the baskets skipped above: those deferred for `a`, and those deferred for `b` but not for `a`.
        deferred_a = lookup_join(
            candidates, _select_pair_side(deferred, "a"), "a", "inner"
        ).join(_select_pair_side(ranked, "b"), ["basket", "b"])
        deferred_b = lookup_join(
            candidates, _select_pair_side(deferred, "b"), "b", "inner"
        ).join(_select_pair_side(prefix, "a"), ["basket", "a"])
        deferred_pairs = deferred_a.unionByName(deferred_b).select(
            "a", "b", lit(1).alias("baskets")
        )
        return (
            candidates.unionByName(deferred_pairs)
            .groupBy("a", "b")
            .agg(F.sum("baskets").alias("baskets"))
        )


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return the frequent pairs, with each item's own support count as `baskets_a` and `baskets_b`."""
    pairs = baskets.frequent_pairs(min_baskets)
    item_counts = baskets.item_counts()
    with_count_a = lookup_join(pairs, item_counts.toDF("a", "baskets_a"), "a", "inner")
    return lookup_join(
        with_count_a, item_counts.toDF("b", "baskets_b"), "b", "inner", keys_like=pairs
    )


def compute_product_affinities(sales: DataFrame, min_orders: int) -> DataFrame:
    """Return the product pairs that appear together in at least `min_orders` orders, with order counts and lift."""
    baskets = Baskets.gather(to_basket_items(sales))
    pair_count = col("baskets")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return find_frequent_pairs(baskets, min_orders).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_count.alias("orders_both"),
        count_a.alias("orders_a"),
        count_b.alias("orders_b"),
        (
            pair_count.cast("double")
            * baskets.count()
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))


def _select_pair_side(df: DataFrame, item_alias: str) -> DataFrame:
    return df.select("basket", col("item").alias(item_alias))
