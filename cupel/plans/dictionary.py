"""Data dictionary for the gold layer. The descriptions appear in the catalog as column comments on published views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from cupel.functions.numbers import sum_or_zero
from cupel.operators.shaping import prepend_labels, union_by_name
from cupel.plans.gold import (
    CUSTOMER_DIMENSION,
    DIMENSIONS,
    FACT,
    PRODUCT_DIMENSION,
    StarSchema,
    join_dimensions,
)

DESCRIPTIONS = {
    CUSTOMER_DIMENSION.name: {
        "customer_key": "Position of the row in id order, from 1. It can change with every load.",
        "customer_id": "The CRM's id. It repeats if the ERP has several rows for the customer.",
        "customer_number": "The number by which the CRM and the ERP know the same customer.",
        "first_name": "Given name on the newest CRM record, without outer spaces.",
        "last_name": "Family name on the newest CRM record, without outer spaces.",
        "country": "From the ERP. It is n/a if left blank there, and null if the ERP has no location.",
        "marital_status": "Single, Married or n/a.",
        "gender": "Female, Male or n/a. The ERP's value is used only where the CRM has none.",
        "birthdate": "From the ERP. Null if missing or after the day of the load.",
        "create_date": "The day on which the newest CRM record was written.",
    },
    PRODUCT_DIMENSION.name: {
        "product_key": "Position of the row by start date and number, from 1. It can change with every load.",
        "product_id": "The CRM's id of the product's current version.",
        "product_number": "The number by which sales lines name the product.",
        "product_name": "The name as the CRM has it.",
        "category_id": "The category code from the start of the CRM's product key.",
        "category": "Top-level group in the ERP's lookup. Null if the lookup lacks the code.",
        "subcategory": "Second-level group in the ERP's lookup.",
        "maintenance": "Yes or No: whether such products need servicing.",
        "cost": "Cost of one unit in whole money. A missing cost is 0.",
        "product_line": "Mountain, Road, Touring, Other Sales or n/a.",
        "start_date": "The first day of the current version.",
    },
    FACT: {
        "order_number": "The order that the line belongs to. Lines have no number of their own.",
        "product_key": "The product's row in dim_products as it is today. Null if the product is unknown.",
        "customer_key": "The buyer's row in dim_customers. Null if the buyer is unknown.",
        "order_date": "The day of ordering. Null if the source gives no real day.",
        "shipping_date": "The day of shipping. Null if not yet shipped, or if the source gives no real day.",
        "due_date": "The last day for payment. Null if the source gives no real day.",
        "sales_amount": "Quantity times absolute price in whole money, or the stated amount if either is missing.",
        "quantity": "Units as the source states them, which may be zero or negative.",
        "price": "Price of one unit in whole money. If not positive at the source, the stated amount per unit.",
    },
}


def describe_star(star: StarSchema) -> DataFrame:
    """Return one row per gold column with its ordinal position, data type, description, row count and null count."""
    # Surrogate keys are never null in a dimension, and are null in the fact only where the natural key is unmatched.
    # So a constant placeholder avoids the sort, and only per-key aggregates are joined to a full dimension.
    placeholder_key = lit(1).cast("bigint")
    dimension_profiles = [
        _describe_view(
            dimension.name,
            star.rows(dimension).withColumns(
                {dimension.key: placeholder_key, "copies": lit(1)}
            ),
        )
        for dimension in DIMENSIONS
    ]
    lookups = star.links()
    facts = join_dimensions(star.lines(), *lookups)
    unmatched_counts = {
        dimension.key: lookup.count_unmatched(facts, "rows").scalar()
        for dimension, lookup in zip(DIMENSIONS, lookups, strict=True)
    }
    return union_by_name(
        [
            *dimension_profiles,
            _describe_view(
                FACT,
                facts.withColumns(dict.fromkeys(unmatched_counts, placeholder_key)),
                **unmatched_counts
            ),
        ]
    )


def _describe_view(view_name: str, rows: DataFrame, **null_counts: Column) -> DataFrame:
    dtypes = dict(rows.dtypes)
    column_profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(dtypes[name]).alias("data_type"),
            lit(description).alias("description"),
            sum_or_zero("copies").alias("row_count"),
            null_counts.get(name, sum_or_zero(when(isnull(name), col("copies")))).alias(
                "null_count"
            ),
        )
        for ordinal, (name, description) in enumerate(
            DESCRIPTIONS[view_name].items(), start=1
        )
    ]
    return prepend_labels(
        rows.agg(array(*column_profiles).alias("entries")).select(inline("entries")),
        view_name=view_name,
    )
