"""Market basket analysis jobs over a data directory. Each order is a basket, and a product counts once per order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cupel.baskets.itemsets import find_frequent_itemsets
from cupel.baskets.pairs import to_basket_items, compute_product_affinities
from cupel.schemas import SALES
from cupel.sources.inputs import read_bronze


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that appear together in at least `min_orders` orders, with their lift."""
    return compute_product_affinities(read_bronze(spark, data_dir)[SALES], min_orders)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 10,
    support_denominator: int = 10_000,
) -> DataFrame:
    """Return the product sets found in at least `min_orders` orders and 1 / `support_denominator` of all orders."""
    itemsets = find_frequent_itemsets(
        to_basket_items(read_bronze(spark, data_dir)[SALES]),
        min_orders,
        support_denominator,
    )
    return itemsets.select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        col("baskets").alias("orders"),
    )
