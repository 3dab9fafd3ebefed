"""Bronze-to-silver transformations. Only the customer table is filtered and deduplicated; the rest keep all rows."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_sub, lit, trim

from cupel.functions import cleansing
from cupel.functions.dates import (
    date_from_number,
    date_desc_sort_key,
    timestamp_literal,
    null_if_future,
)
from cupel.functions.text import decode, normalize_key, strip_prefix, strip_separator
from cupel.operators.ordering import Order, get_first_per_key, add_lead_per_key
from cupel.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIME_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
)
from cupel.sources.inputs import SNAPSHOT_TIME, Layer, LazyLayer, read_bronze

CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)

# Sort order for product versions. The columns after the first two are only deterministic tie-breakers.
_VERSION_ORDER = (
    "prd_start_dt",
    "prd_id",
    "prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_end_dt",
)


def customer_dedup_order() -> Order:
    """Return the sort order for customer deduplication: latest first, with attribute values as tie-breakers."""
    return [date_desc_sort_key("cst_create_date"), *CUSTOMER_ATTRIBUTES]


def standardize_customers(df: DataFrame) -> DataFrame:
    """Trim customer names and map codes to labels, preserving all rows and other columns."""
    return df.withColumns(
        {
            "cst_firstname": trim("cst_firstname"),
            "cst_lastname": trim("cst_lastname"),
            "cst_marital_status": decode(
                "cst_marital_status", cleansing.MARITAL_STATUSES
            ),
            "cst_gndr": decode("cst_gndr", cleansing.CRM_GENDERS),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return the latest record for each customer ID, standardized. Records with a null ID are dropped."""
    non_null_id_df = raw.filter(col("cst_id").isNotNull())
    return standardize_customers(
        get_first_per_key(non_null_id_df, ["cst_id"], customer_dedup_order())
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Split the product key, decode the product line, default null costs to 0 and recompute end dates.

    Source end dates are unreliable: many precede their start date. Each version therefore ends the day before
    the next version of the same raw key starts, and the latest has a null end date. Extra columns are preserved.
    """
    extra_columns = [
        name for name in raw.columns if name not in BRONZE_SCHEMAS[PRODUCTS].names
    ]
    raw_key = col("prd_key")
    versions_df = raw.withColumn("history", normalize_key(raw_key))
    return add_lead_per_key(
        versions_df, ["history"], _VERSION_ORDER, "prd_start_dt", "next_start"
    ).select(
        "prd_id",
        cleansing.extract_category_id(raw_key).alias("cat_id"),
        cleansing.product_number(raw_key).alias("prd_key"),
        "prd_nm",
        coalesce("prd_cost", lit(0)).alias("prd_cost"),
        decode("prd_line", cleansing.PRODUCT_LINES).alias("prd_line"),
        col("prd_start_dt").cast("date"),
        date_sub(col("next_start").cast("date"), 1).alias("prd_end_dt"),
        *extra_columns,
    )


def filter_current_products(versions_df: DataFrame) -> DataFrame:
    """Return the cleaned product versions that have no end date."""
    return versions_df.filter(col("prd_end_dt").isNull())


def repair_amounts(sales_df: DataFrame) -> DataFrame:
    """Repair the amount and price of each sales line. Both repairs are computed from the original values."""
    original_columns = col("sls_sales"), col("sls_quantity"), col("sls_price")
    return sales_df.withColumns(
        {
            "sls_sales": cleansing.repair_sales_amount(*original_columns),
            "sls_price": cleansing.repair_price(*original_columns),
        }
    )


def clean_sales(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse integer dates and repair amounts. With `strict`, a malformed date raises instead of becoming null."""
    parsed_df = raw.withColumns(
        {name: date_from_number(col(name), strict) for name in SALES_DATE_COLUMNS}
    )
    return repair_amounts(parsed_df)


def clean_demographics(raw: DataFrame, today: date) -> DataFrame:
    """Convert ERP IDs to CRM customer numbers, standardize gender values and set future birthdates to null."""
    return raw.withColumns(
        {
            "cid": strip_prefix(col("cid"), cleansing.DEMOGRAPHICS_ID_PREFIX),
            "bdate": null_if_future(col("bdate"), today),
            "gen": decode("gen", cleansing.ERP_GENDERS),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Convert ERP IDs to CRM customer numbers and map country codes to names."""
    return raw.withColumns(
        {
            "cid": strip_separator(col("cid"), cleansing.LOCATION_ID_SEPARATOR),
            "cntry": cleansing.normalize_country(col("cntry")),
        }
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    """Select the columns of the ERP category lookup, leaving the values unchanged."""
    return raw.select(*BRONZE_SCHEMAS[CATEGORIES].names)


def add_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the silver load timestamp column."""
    return df.withColumn(LOAD_TIME_COLUMN, timestamp_literal(load_time))


def build_silver_layer(
    bronze: Layer, load_time: datetime, strict: bool = False
) -> Layer:
    """Lazily build the silver tables from `bronze` for a load at `load_time`, without writing them."""
    cleaners = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: partial(clean_sales, strict=strict),
        DEMOGRAPHICS: partial(clean_demographics, today=load_time.date()),
        LOCATIONS: clean_locations,
        CATEGORIES: clean_categories,
    }
    return LazyLayer(
        lambda name: add_load_time(cleaners[name](bronze[name]), load_time),
        tuple(bronze),
    )


def read_silver(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> Layer:
    """Read the bronze tables in `data_dir` and return them cleaned as the silver layer."""
    return build_silver_layer(read_bronze(spark, data_dir), load_time)
