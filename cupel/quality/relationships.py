"""Referential integrity checks for the join keys of the star schema.

Both sides of a relationship are aggregated by key rather than joined, so hot keys do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from cupel.functions.numbers import sum_or_zero
from cupel.functions.text import UNKNOWN, normalize_key, coalesce_known
from cupel.operators.shaping import prepend_labels, union_by_name
from cupel.plans.gold import build_customer_rows, build_product_rows
from cupel.plans.silver import filter_current_products
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.sources.inputs import Layer


def count_relationship_keys(silver: Layer) -> dict[str, DataFrame]:
    """Return the `child_rows` and `parent_rows` counts per `key` for each of the model's five relationships."""
    customer_numbers = silver[CUSTOMERS].select(normalize_key("cst_key"))
    relationships = {
        "customer_demographics": (
            customer_numbers,
            silver[DEMOGRAPHICS].select(normalize_key("cid")),
        ),
        "customer_location": (
            customer_numbers,
            silver[LOCATIONS].select(normalize_key("cid")),
        ),
        "product_category": (
            filter_current_products(silver[PRODUCTS]).select(normalize_key("cat_id")),
            silver[CATEGORIES].select(normalize_key("id")),
        ),
        "sales_product": (
            silver[SALES].select(normalize_key("sls_prd_key")),
            build_product_rows(silver).select(normalize_key("product_number")),
        ),
        "sales_customer": (
            silver[SALES].select("sls_cust_id"),
            build_customer_rows(silver).select("customer_id"),
        ),
    }
    return {
        name: _count_child_and_parent_rows(*key_dfs)
        for name, key_dfs in relationships.items()
    }


def check_referential_integrity(silver: Layer) -> DataFrame:
    """Per relationship, count child rows with a null key or zero, one or many parents, and unreferenced parents."""
    child_rows = col("child_rows")
    parent_rows = col("parent_rows")
    has_key = col("key").isNotNull()
    metrics = [
        sum_or_zero(child_rows).alias("child_rows"),
        sum_or_zero(when(~has_key, child_rows)).alias("null_keys"),
        sum_or_zero(when(has_key & (parent_rows == 0), child_rows)).alias("unmatched"),
        sum_or_zero(when(has_key & (parent_rows == 1), child_rows)).alias(
            "matched_once"
        ),
        sum_or_zero(when(has_key & (parent_rows > 1), child_rows)).alias(
            "matched_many"
        ),
        sum_or_zero(when(~has_key | (child_rows == 0), parent_rows)).alias(
            "unused_parents"
        ),
    ]
    return union_by_name(
        prepend_labels(counts.agg(*metrics), relationship=name)
        for name, counts in count_relationship_keys(silver).items()
    )


def find_fanout_keys(silver: Layer) -> DataFrame:
    """Return duplicate parent keys and the number of extra rows each adds to its join."""
    return union_by_name(
        counts.filter(col("key").isNotNull() & (col("parent_rows") > 1)).select(
            lit(name).alias("relationship"),
            col("key").cast("string").alias("key_value"),
            "parent_rows",
            "child_rows",
            (col("child_rows") * (col("parent_rows") - 1)).alias("extra_rows"),
        )
        for name, counts in count_relationship_keys(silver).items()
    )


def find_orphan_sales_keys(silver: Layer) -> DataFrame:
    """Return product numbers and customer IDs in sales that have no dimension row, with the affected sales totals."""
    dimensions = {
        "product": (
            normalize_key("sls_prd_key"),
            filter_current_products(silver[PRODUCTS]).select(normalize_key("prd_key")),
        ),
        "customer": (col("sls_cust_id"), silver[CUSTOMERS].select("cst_id")),
    }

    def find_orphans(foreign_key: Column, dimension_keys: DataFrame) -> DataFrame:
        sales_by_key = (
            silver[SALES]
            .groupBy(foreign_key.alias("missing_key"))
            .agg(
                count("*").alias("line_count"),
                sum_or_zero("sls_sales").alias("sales_amount"),
                F.min("sls_order_dt").alias("first_order_date"),
                F.max("sls_order_dt").alias("last_order_date"),
            )
        )
        # Use a left join: Spark may push an anti join below the aggregation, causing skew on hot keys.
        joined = sales_by_key.join(
            prepend_labels(
                dimension_keys.toDF("missing_key").distinct(), is_known=True
            ),
            "missing_key",
            "left",
        )
        orphans = joined.filter(isnull("is_known")).drop("is_known")
        return orphans.withColumn("missing_key", col("missing_key").cast("string"))

    return union_by_name(
        prepend_labels(find_orphans(*join_args), dimension=name)
        for name, join_args in dimensions.items()
    )


def compare_gender_sources(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count cleaned customers per combination of CRM and ERP gender, with the value the model resolves it to."""
    crm_gender = col("crm_gender")
    erp_gender = col("erp_gender")
    # Reduce each side to at most three rows per customer number, counting each cleaned customer once.
    crm_counts = customers.groupBy(
        normalize_key("cst_key").alias("number"), col("cst_gndr").alias("crm_gender")
    ).count()
    erp_values = demographics.select(
        normalize_key("cid").alias("number"), col("gen").alias("erp_gender")
    ).distinct()
    pair_counts = (
        crm_counts.join(erp_values, "number", "left")
        .groupBy(crm_gender, erp_gender)
        .agg(F.sum("count").alias("customers"))
    )
    has_conflict = coalesce(
        (crm_gender != UNKNOWN) & (erp_gender != UNKNOWN) & (crm_gender != erp_gender),
        lit(False),
    )
    return pair_counts.select(
        crm_gender,
        erp_gender,
        coalesce_known(crm_gender, erp_gender).alias("resolved_gender"),
        has_conflict.alias("conflict"),
        "customers",
    )


def _count_child_and_parent_rows(
    child_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    keys = union_by_name(
        [
            prepend_labels(child_keys.toDF("key"), is_child=True),
            prepend_labels(parent_keys.toDF("key"), is_child=False),
        ]
    )
    is_child = col("is_child")
    return keys.groupBy("key").agg(
        count_if(is_child).alias("child_rows"), count_if(~is_child).alias("parent_rows")
    )
