"""Rule-based matching of customer ids: by shared customer number, or by similar name and identical birthdate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    levenshtein,
    lit,
    lower,
)

from cupel.functions.dates import date_literal
from cupel.functions.faults import EARLIEST_BIRTHDATE
from cupel.functions.text import normalize_key
from cupel.operators.components import connected_components
from cupel.operators.joins import lookup_join
from cupel.operators.similarity import find_similar_text_pairs
from cupel.operators.tiles import expand_member_pairs
from cupel.sources.scratch import materialize


def find_similar_customers(customers: DataFrame) -> DataFrame:
    """Return the id pairs in the customer dimension with the same birthdate and full names at most one edit apart."""
    has_full_name = (col("first_name") != "") & (col("last_name") != "")
    has_valid_birthdate = col("birthdate") >= date_literal(EARLIEST_BIRTHDATE)
    match_key = concat(
        col("birthdate").cast("string"),
        lower(concat_ws(" ", "first_name", "last_name")),
    )
    customer_keys = materialize(
        customers.filter(has_full_name & has_valid_birthdate)
        .select(match_key.alias("identity"), "customer_id")
        .distinct()
    )

    duplicate_keys = (
        customer_keys.groupBy(col("identity").alias("text_a"))
        .count()
        .filter(col("count") > 1)
    )
    similar_keys = (
        find_similar_text_pairs(
            customer_keys, "identity", exact_prefix=len("yyyy-MM-dd")
        )
        .unionByName(duplicate_keys.select("text_a", col("text_a").alias("text_b")))
        .withColumn("edits", levenshtein("text_a", "text_b"))
        .filter(col("edits") <= 1)
    )
    pairs = expand_member_pairs(
        similar_keys.toDF("group_a", "group_b", "edits"),
        customer_keys.toDF("group", "member"),
    )
    # Deduplicate, since two ids that both have several birthdates can match more than once.
    return pairs.select(
        col("a").alias("customer_id_a"), col("b").alias("customer_id_b"), "edits"
    ).distinct()


def cluster_by_customer_number(records: DataFrame) -> DataFrame:
    """Cluster raw customer ids linked by shared numbers, returning each id with its cluster's smallest id and size."""
    records_with_id = records.dropna(subset="cst_id")
    customer_numbers = records_with_id.select(
        "cst_id", normalize_key("cst_key").alias("number")
    ).filter(col("number") != "")
    # Linking each id to the smallest id with the same number connects them all without generating every pair.
    shared_numbers = customer_numbers.groupBy("number").agg(
        F.min("cst_id").alias("first"), F.max("cst_id").alias("last")
    )
    shared_numbers = materialize(
        shared_numbers.filter(col("first") < col("last")).drop("last")
    )
    edges = lookup_join(customer_numbers, shared_numbers, "number", "inner").select(
        "cst_id", "first"
    )
    return with_clusters(records_with_id.select("cst_id").distinct(), "cst_id", edges)


def with_clusters(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add `master_id` and `cluster_size` to a DataFrame with unique ids. An id with no edges is its own master."""
    clusters = connected_components(edges).withColumnRenamed("node", id_column)
    return df.join(clusters, id_column, "left").select(
        *df.columns,
        coalesce("root", id_column).alias("master_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
