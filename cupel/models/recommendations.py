"""Recommend products that a customer has not purchased yet.

Candidates from association rules on the customer's purchases rank first. The remaining products follow by
popularity (distinct buyers), so a list is only short if the customer has purchased nearly every product.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from cupel.baskets.pairs import Baskets, to_basket_items, find_frequent_pairs
from cupel.functions.numbers import sum_or_zero, integer_divide
from cupel.functions.text import normalize_key
from cupel.operators.joins import fits_broadcast, lookup_join
from cupel.operators.ordering import add_row_number
from cupel.operators.shaping import repartition_for_fanout, union_by_name
from cupel.operators.skew import HotKeys
from cupel.operators.tiles import assign_tiles
from cupel.sources.scratch import materialize

# Default minimum support (number of shared orders) and confidence for an association rule a -> b.
MIN_SHARED_ORDERS = 2
MIN_CONFIDENCE = 0.02
# Store confidence as integer parts per million, so sums and rankings don't depend on summation order.
_CONFIDENCE_SCALE = 1_000_000
# Added to the confidence denominator so that products with very few orders don't produce high-confidence rules.
_SMOOTHING_ORDERS = 5

_RANKS_PER_ROW = 10_000


def recommend(
    sales: DataFrame,
    places: int,
    min_shared_orders: int = MIN_SHARED_ORDERS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """For each customer in the cleaned `sales`, return the top `places` products that only others have purchased.

    An association rule must have a support of at least `min_shared_orders` and a confidence of `min_confidence` or more.
    Weaker associations are mostly noise and are less predictive than popularity.
    """
    sales = sales.dropna(subset=["sls_cust_id", "sls_prd_key"])
    purchases = sales.select(
        col("sls_cust_id").alias("customer_id"),
        normalize_key("sls_prd_key").alias("product"),
    )
    distinct_purchases = materialize(purchases.distinct())
    # From here on, the popularity rank serves as the product ID.
    popularity = add_row_number(
        distinct_purchases.groupBy("product").count(),
        [-col("count"), "product"],
        "rank",
    )
    ranks = popularity.drop("count")
    ranked_purchases = materialize(
        lookup_join(distinct_purchases, ranks, "product", "inner").drop("product")
    )
    rules = _pack_rules(_rules(sales, ranks, min_shared_orders, min_confidence))
    num_products = ranks.count()
    can_broadcast_rules = fits_broadcast(rules)
    num_candidates = _estimate_candidate_count(popularity, rules)

    def rank_candidates(purchases_df: DataFrame, *partition_cols: str) -> DataFrame:
        def repartition(df: DataFrame) -> DataFrame:
            return repartition_for_fanout(df, *partition_cols, held_rows=num_candidates)

        if can_broadcast_rules:
            with_rules = repartition(purchases_df).join(
                broadcast(rules), "rank", "left"
            )
        else:
            with_rules = repartition(lookup_join(purchases_df, rules, "rank"))
        popular = _generate_popular_candidates(
            purchases_df, num_products, places, repartition
        ).withColumn("confidence", lit(0))
        return _select_top_candidates(
            union_by_name([_generate_rule_candidates(with_rules), popular]), places
        )

    # Candidates far outnumber purchases, so partition purchases by customer to avoid shuffling the candidates.
    hot_keys = HotKeys.find(distinct_purchases, col("customer_id"))
    is_hot = hot_keys.contain(col("customer_id"))
    top_candidates = rank_candidates(ranked_purchases.filter(~is_hot), "customer_id")
    if hot_keys:
        top_candidates = top_candidates.unionByName(
            rank_candidates(ranked_purchases.filter(is_hot), "customer_id", "rank")
        )
    recommendations = lookup_join(
        materialize(top_candidates),
        ranks.toDF("offer", "product_number"),
        "offer",
        "inner",
    )
    return recommendations.select("customer_id", "position", "product_number")


def _rules(
    sales: DataFrame, ranks: DataFrame, min_shared_orders: int, min_confidence: float
) -> DataFrame:
    """Mine association rules, returning the antecedent (`rank`), consequent (`offer`) and `confidence`."""
    basket_items = lookup_join(
        to_basket_items(sales), ranks.toDF("rank", "item"), "item", "inner"
    )
    baskets = Baskets.gather(basket_items.select("basket", col("rank").alias("item")))

    def build_rule(antecedent: str, consequent: str) -> Column:
        confidence = integer_divide(
            col("baskets") * _CONFIDENCE_SCALE,
            col(f"baskets_{antecedent}") + _SMOOTHING_ORDERS,
        )
        return struct(
            col(antecedent).alias("rank"),
            col(consequent).alias("offer"),
            confidence.alias("confidence"),
        )

    both_directions = inline(array(build_rule("a", "b"), build_rule("b", "a")))
    rules = find_frequent_pairs(baskets, min_shared_orders).select(both_directions)
    return materialize(
        rules.filter(col("confidence") >= round(min_confidence * _CONFIDENCE_SCALE))
    )


def _pack_rules(rules: DataFrame) -> DataFrame:
    """Collect each `rank`'s rules into bounded-size arrays, packing `offer` and `confidence` into one integer."""
    packed = col("offer") * _CONFIDENCE_SCALE + col("confidence")
    tiles = assign_tiles(rules, "rank", "offer", _RANKS_PER_ROW).groupBy("rank", "tile")
    return materialize(tiles.agg(collect_list(packed).alias("rules")).drop("tile"))


def _estimate_candidate_count(popularity: DataFrame, rules: DataFrame) -> int:
    """Estimate the number of candidate rows: for each purchase, its rules, the product itself and a popular product."""
    rule_counts = popularity.join(
        rules.select("rank", size("rules").alias("rules")), "rank", "left"
    ).fillna({"rules": 0})
    return rule_counts.agg(sum_or_zero(col("count") * (col("rules") + 2))).first()[0]


def _generate_rule_candidates(purchases: DataFrame) -> DataFrame:
    """Explode each purchase into one candidate per rule, plus one row flagging the purchased product as owned."""
    rule = col("rule")
    owned_sentinel = array(lit(None).cast("bigint"))
    return purchases.withColumn(
        "rule", explode_outer(concat("rules", owned_sentinel))
    ).select(
        "customer_id",
        coalesce(integer_divide(rule, _CONFIDENCE_SCALE), "rank").alias("offer"),
        (rule % _CONFIDENCE_SCALE).alias("confidence"),
        when(rule.isNull(), True).alias("is_owned"),
    )


def _generate_popular_candidates(
    purchases: DataFrame,
    num_products: int,
    places: int,
    repartition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Generate enough of the most popular products per customer to include `places` unpurchased ones."""
    first_rank = col("rank")
    last_rank = col("last")
    rank_limits = purchases.groupBy("customer_id").agg(
        least(count("*") + places, lit(num_products)).alias("last")
    )
    # A shared account may have purchased most of the catalog, so generate the ranks in chunks.
    chunks = rank_limits.withColumn(
        "rank", explode(sequence(lit(1), last_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = sequence(first_rank, least(first_rank + _RANKS_PER_ROW - 1, last_rank))
    return repartition(chunks).select("customer_id", explode(ranks).alias("offer"))


def _select_top_candidates(candidates: DataFrame, places: int) -> DataFrame:
    scores = candidates.groupBy("customer_id", "offer").agg(
        F.sum("confidence").alias("score"), count("is_owned").alias("owned")
    )
    # Filtering directly on the row number lets each task keep only its top N rows before any shuffle.
    position = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "offer")
    )
    ranked = scores.filter(col("owned") == 0).select(
        "customer_id", "offer", position.alias("position")
    )
    return ranked.filter(col("position") <= places)
