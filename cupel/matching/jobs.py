"""Customer matching jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.matching.duplicates import cluster_by_customer_number, find_similar_customers
from cupel.matching.linkage import (
    extract_match_attributes,
    build_master_records,
    compute_match_probabilities,
)
from cupel.plans.gold import build_customer_rows
from cupel.plans.silver import read_silver
from cupel.schemas import CUSTOMERS
from cupel.sources.inputs import read_bronze
from cupel.sources.scratch import materialize


def customer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer id pairs with the same birthdate and names at most one edit apart, for manual review."""
    return find_similar_customers(build_customer_rows(read_silver(spark, data_dir)))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to the master id of its cluster, linking ids that share a customer number."""
    return cluster_by_customer_number(read_bronze(spark, data_dir)[CUSTOMERS])


def customer_match_model(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Return each customer id with its master record, as resolved by the probabilistic linkage model."""
    customers = materialize(
        extract_match_attributes(build_customer_rows(read_silver(spark, data_dir)))
    )
    return build_master_records(
        customers,
        compute_match_probabilities(customers).filter(
            col("probability") >= min_probability
        ),
    )
