"""Surrogate keys that are stable across loads, so that stored facts and exports remain valid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cupel.operators.ordering import add_row_number
from cupel.schemas import BIGINT, INT, make_schema
from cupel.sources.tables import Table

KEY_MAP_SCHEMA = make_schema(customer_id=BIGINT, customer_key=BIGINT, first_load=INT)


def extend_key_map(key_map: Table, records: DataFrame, load_number: int) -> int:
    """Assign the next surrogate keys, in id order, to the new customers in `records`. Return the number assigned."""
    existing_keys = key_map.read()
    next_key = (existing_keys.agg(F.max("customer_key")).first()[0] or 0) + 1
    customer_ids = (
        records.select(col("cst_id").alias("customer_id")).dropna().distinct()
    )
    new_keys = add_row_number(
        customer_ids.join(existing_keys, "customer_id", "left_anti"),
        ["customer_id"],
        "customer_key",
        next_key,
    )
    return key_map.replace_parts(
        new_keys.withColumn("first_load", lit(load_number)), f"from-{next_key}"
    )


def compare_with_full_reload(keys: DataFrame) -> DataFrame:
    """Add the key that a full reload would assign to each customer, and flag where it differs from the stored key."""
    renumbered = add_row_number(keys, ["customer_id"], "renumbered_key")
    is_shifted = col("renumbered_key") != col("customer_key")
    return renumbered.select(
        *keys.columns, "renumbered_key", is_shifted.alias("shifted")
    )
