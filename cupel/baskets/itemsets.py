"""Frequent itemset mining by extending frequent itemsets one item at a time.

Items are ranked by ascending frequency. An itemset is extended only with later items that form a frequent pair with
its first item, so best-sellers come last and have few possible extensions. A basket's subsets are never enumerated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    posexplode,
    size,
    sort_array,
)

from cupel.baskets.pairs import MAX_REGULAR_BASKET_LINES, Baskets
from cupel.operators.joins import lookup_join
from cupel.operators.ordering import add_row_number
from cupel.operators.shaping import union_by_name
from cupel.sources.scratch import IterationCheckpointer, materialize


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    support_denominator: int,
    max_lines: int = MAX_REGULAR_BASKET_LINES,
) -> DataFrame:
    """Return each frequent itemset of size two or more, as its sorted `items` and its support count `baskets`.

    `basket_items` has the columns `basket` and `item`. An itemset is frequent if it appears in at least
    `min_baskets` baskets and in at least 1 / `support_denominator` of all baskets.
    """
    total_baskets = basket_items.select("basket").distinct().count()
    min_support = max(min_baskets, -(-total_baskets // support_denominator))
    # An item's line count is an upper bound on its support, so filtering on it is safe and avoids a distinct count.
    candidate_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    item_ranks = add_row_number(candidate_items, ["count", "item"], "number").drop(
        "count"
    )

    # There are at most `support_denominator` * mean lines per basket candidate items, which bounds every basket's size.
    baskets = materialize(
        lookup_join(basket_items, item_ranks, "item", "inner")
        .groupBy("basket")
        .agg(sort_array(collect_set("number")).alias("items"))
        .filter(size("items") > 1)
    )
    pairs = _split_by_size(baskets, max_lines).frequent_pairs(min_support)
    pair_itemsets = pairs.select(array("a", "b").alias("members"), "baskets")
    itemsets = union_by_name(
        [pair_itemsets, *_find_larger_itemsets(baskets, pairs, min_support)]
    )

    members = materialize(itemsets.withColumn("number", explode("members")))
    grouped = lookup_join(members, item_ranks, "number", "inner").groupBy(
        "members", "baskets"
    )
    return grouped.agg(sort_array(collect_list("item")).alias("items")).select(
        "items", "baskets"
    )


def _split_by_size(baskets: DataFrame, max_lines: int) -> Baskets:
    is_regular = size("items") <= max_lines
    exploded_columns = (
        "basket",
        explode("items").alias("item"),
        size("items").alias("lines"),
    )
    return Baskets(
        baskets.filter(is_regular),
        baskets.filter(~is_regular).select(*exploded_columns),
    )


def _find_larger_itemsets(
    baskets: DataFrame, pairs: DataFrame, min_support: int
) -> list[DataFrame]:
    """Return the frequent itemsets of size three or more, as one DataFrame per size.

    Intermediate rows hold an itemset (`members`), the remaining basket items that could extend it (`rest`), and the
    number of `baskets` that share both.
    """
    partners = materialize(
        pairs.groupBy("a")
        .agg(collect_list("b").alias("partners"))
        .filter(size("partners") > 1)
    )
    distinct_baskets = materialize(
        baskets.filter(size("items") > 2)
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )
    suffix = F.slice("items", col("index") + 2, size("items")).alias("items")
    item_suffixes = distinct_baskets.select(
        "*", posexplode("items").alias("index", "a")
    ).select("a", suffix, "baskets")
    singletons = lookup_join(item_suffixes, partners, "a", "inner").select(
        array("a").alias("members"),
        sort_array(array_intersect("items", "partners")).alias("rest"),
        "baskets",
    )
    # These pairs need no support check, because `rest` contains only items that form a frequent pair with `a`.
    frontier = _extend_itemsets(singletons.filter(size("rest") > 1))
    levels = []
    checkpointer = IterationCheckpointer()
    while not (candidates := checkpointer.store(_extend_itemsets(frontier))).isEmpty():
        support_counts = candidates.groupBy("members").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(materialize(support_counts.filter(col("baskets") >= min_support)))
        frontier = _prune_candidates(candidates, levels[-1])
    return levels


def _prune_candidates(candidates: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep the frequent candidates and prune their `rest` arrays.

    An item stays in `rest` only if substituting it for the candidate's last member also gives a frequent itemset.
    """
    prefix = F.slice("members", 1, size("members") - 1).cast("string").alias("stem")
    last_item = element_at("members", -1)
    extensions = materialize(
        frequent_itemsets.groupBy(prefix).agg(collect_list(last_item).alias("endings"))
    )
    matched = lookup_join(
        candidates.filter(size("rest") > 0).select("*", prefix),
        extensions,
        "stem",
        "inner",
    )
    pruned_rest = sort_array(array_intersect("rest", "endings")).alias("rest")
    return matched.filter(array_contains("endings", last_item)).select(
        "members", pruned_rest, "baskets"
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate the next level of candidates by extending each itemset with each item in its `rest`."""
    exploded = itemsets.select("*", posexplode("rest").alias("index", "item"))
    return exploded.groupBy(
        array_append("members", col("item")).alias("members"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
    ).agg(F.sum("baskets").alias("baskets"))
