"""Data quality checks that return the violating rows, keys or values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from cupel.functions import faults
from cupel.functions.dates import is_valid_date_number
from cupel.functions.text import normalize_key
from cupel.operators.joins import not_in
from cupel.plans.silver import repair_amounts
from cupel.schemas import BRONZE, SALES_DATE_COLUMNS, SILVER


def has_misordered_sales_dates() -> Column:
    """Flag sales lines whose order date is after the ship or due date. Works on both integer and date columns."""
    return faults.is_after_any(*map(col, SALES_DATE_COLUMNS))


def has_invalid_sales_amounts() -> Column:
    """Flag sales lines whose amount, quantity and price are not all positive and mutually consistent."""
    return faults.has_invalid_amounts(
        col("sls_sales"), col("sls_quantity"), col("sls_price")
    )


def has_invalid_product_cost() -> Column:
    """Flag product versions with a null or negative cost. Zero is allowed."""
    return faults.is_missing_or_negative(col("prd_cost"))


def has_misordered_product_dates() -> Column:
    """Flag product versions whose start date is after their end date."""
    return faults.is_after_any(col("prd_start_dt"), col("prd_end_dt"))


def find_primary_key_violations(df: DataFrame, key_column: str) -> DataFrame:
    """Return the duplicate and null values of `key_column` with their row counts."""
    counts_df = df.groupBy(col(key_column).alias("key_value")).agg(
        count("*").alias("tot_count")
    )
    return counts_df.filter((col("tot_count") > 1) | col("key_value").isNull())


def find_untrimmed_values(
    df: DataFrame, columns: Sequence[str], include_trailing: bool = False
) -> DataFrame:
    """Return the `column_name` and `value` of each string in `columns` with leading (optionally trailing) spaces."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.filter(
        faults.has_untrimmed_spaces(col("value"), include_trailing)
    )


def find_out_of_range_sales_dates(raw_sales_df: DataFrame) -> DataFrame:
    """Return each out-of-range integer date with its order number. The source's 0 for unknown is shown as null."""
    value = col("value")
    dates_df = raw_sales_df.unpivot(
        "sls_ord_num", list(SALES_DATE_COLUMNS), "column_name", "value"
    )
    return dates_df.filter(faults.is_implausible_date_number(value)).select(
        "column_name",
        "sls_ord_num",
        when(value != 0, value).alias("value"),
        (value <= 0).alias("not_positive"),
    )


def find_misordered_sales(raw_sales_df: DataFrame) -> DataFrame:
    """Return the sales lines with out-of-order dates in each `layer`, with dates as yyyyMMdd integers.

    Cleansing only nulls invalid dates, so silver's violations are a subset of bronze's and one scan covers both.
    """
    bronze_struct = struct(lit(BRONZE).alias("layer"), *SALES_DATE_COLUMNS)
    valid_dates = [
        when(is_valid_date_number(col(name)), col(name)).alias(name)
        for name in SALES_DATE_COLUMNS
    ]
    silver_struct = struct(lit(SILVER).alias("layer"), *valid_dates)
    key_columns = ("sls_ord_num", "sls_prd_key", "sls_cust_id")
    return (
        raw_sales_df.filter(has_misordered_sales_dates())
        .select(*key_columns, inline(array(bronze_struct, silver_struct)))
        .filter(has_misordered_sales_dates())
        .select("layer", *key_columns, *SALES_DATE_COLUMNS)
    )


def preview_amount_repairs(sales_df: DataFrame) -> DataFrame:
    """Return each distinct combination of amount, quantity and price alongside its repaired values."""
    distinct_df = sales_df.select("sls_sales", "sls_quantity", "sls_price").distinct()
    original_columns = {
        "old_sls_sales": col("sls_sales"),
        "old_sls_price": col("sls_price"),
    }
    return repair_amounts(distinct_df.withColumns(original_columns)).select(
        "old_sls_sales", "sls_quantity", "old_sls_price", "sls_sales", "sls_price"
    )


def find_orphan_locations(
    locations_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return the cleaned locations with no matching cleaned customer, using SQL NOT IN semantics.

    A null customer number could match any location, so the result is empty if any customer has one.
    """
    keyed_df = locations_df.withColumn("number", normalize_key("cid"))
    orphans_df = not_in(
        keyed_df,
        customers_df.select(normalize_key("cst_key").alias("number")),
        "number",
    )
    return orphans_df.select("cid", "cntry")
