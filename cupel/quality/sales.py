"""Sales data quality checks that span multiple rows, tables or layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from cupel.functions.dates import date_from_number, truncate_to_month
from cupel.functions.numbers import sum_or_zero
from cupel.functions.text import normalize_key
from cupel.operators.joins import flag_key_exists, lookup_join
from cupel.operators.quantiles import compute_percentiles
from cupel.operators.shaping import merge_by_key
from cupel.plans.gold import StarSchema, weighted_sum
from cupel.plans.silver import filter_current_products, repair_amounts
from cupel.quality.checks import has_invalid_sales_amounts, has_misordered_sales_dates
from cupel.schemas import CLEAN_SCHEMAS, CUSTOMERS, PRODUCTS, SALES, TEXT, extend_schema
from cupel.sources.folders import CommitLog
from cupel.sources.inputs import Layer
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table, commit_atomically

ACCEPTED_SCHEMA = CLEAN_SCHEMAS[SALES]
QUARANTINE_SCHEMA = extend_schema(ACCEPTED_SCHEMA, reasons=TEXT)


def find_inconsistent_orders(raw_sales: DataFrame) -> DataFrame:
    """Return orders with duplicate lines or products, or with more than one customer or order date."""
    lines = raw_sales.filter(col("sls_ord_num").isNotNull())
    non_key_columns = [name for name in lines.columns if name != "sls_ord_num"]
    candidate_lines = lookup_join(
        lines, materialize(_find_candidate_orders(lines)), "sls_ord_num", "inner"
    )
    orders = candidate_lines.groupBy("sls_ord_num").agg(
        count("*").alias("line_count"),
        (count("*") - count_distinct(struct(*non_key_columns))).alias("exact_repeats"),
        (count("sls_prd_key") - count_distinct(normalize_key("sls_prd_key"))).alias(
            "product_repeats"
        ),
        count_distinct("sls_cust_id").alias("customers"),
        count_distinct("sls_order_dt").alias("order_dates"),
    )
    return orders.filter(
        (greatest("exact_repeats", "product_repeats") > 0)
        | (greatest("customers", "order_dates") > 1)
    )


def _find_candidate_orders(lines: DataFrame) -> DataFrame:
    """Prefilter to possibly inconsistent orders, with a few false positives but no false negatives.

    This avoids distinct counts, which would shuffle each line five times. Each product is hashed to one bit of a
    bitmask, so an order with as many set bits as lines cannot contain duplicates.
    """
    product_bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod(F.hash(normalize_key("sls_prd_key")), lit(64)),
    )
    is_suspect = (
        (bit_count(bit_or(product_bit)) < count("*"))
        | (F.min("sls_cust_id") < F.max("sls_cust_id"))
        | (F.min("sls_order_dt") < F.max("sls_order_dt"))
    )
    return (
        lines.groupBy("sls_ord_num")
        .agg(is_suspect.alias("is_suspect"))
        .filter("is_suspect")
        .select("sls_ord_num")
    )


def reconcile_by_month(raw_sales: DataFrame, star: StarSchema) -> DataFrame:
    """Reconcile sales by order month across layers, attributing differences to repairs or dimension join fan-out."""
    order_month = truncate_to_month(date_from_number(col("sls_order_dt"))).alias(
        "order_month"
    )
    bronze_totals = raw_sales.groupBy(order_month).agg(
        count("*").alias("bronze_lines"), sum_or_zero("sls_sales").alias("bronze_sales")
    )
    # With no dimension columns requested, the facts have exactly one row per silver line.
    silver_gold_totals = (
        star.facts()
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            sum_or_zero("sales_amount").alias("silver_sales"),
            sum_or_zero("copies").alias("gold_lines"),
            weighted_sum("sales_amount").alias("gold_sales"),
        )
    )
    return merge_by_key(
        [bronze_totals, silver_gold_totals], ["order_month"]
    ).withColumns(
        {
            "repair_effect": col("silver_sales") - col("bronze_sales"),
            "fanout_effect": col("gold_sales") - col("silver_sales"),
        }
    )


def summarize_repair_impact(raw_sales: DataFrame) -> DataFrame:
    """Summarize the amount repair by error type: lines changed, lines still invalid and the net change in sales."""

    def classify_sign(name: str) -> Column:
        value = col(name)
        return (
            when(value > 0, "positive")
            .when(value == 0, "zero")
            .when(value < 0, "negative")
            .otherwise("missing")
        )

    def count_changed(name: str) -> Column:
        return count_if(~col(f"sls_{name}").eqNullSafe(col(f"raw_{name}"))).alias(
            f"{name}_changed"
        )

    repaired = repair_amounts(
        raw_sales.withColumns(
            {"raw_sales": col("sls_sales"), "raw_price": col("sls_price")}
        )
    )
    return repaired.groupBy(
        classify_sign("raw_sales").alias("sales_state"),
        classify_sign("sls_quantity").alias("quantity_state"),
        classify_sign("raw_price").alias("price_state"),
    ).agg(
        count("*").alias("line_count"),
        count_changed("sales"),
        count_changed("price"),
        count_if(has_invalid_sales_amounts()).alias("still_faulty"),
        (sum_or_zero("sls_sales") - sum_or_zero("raw_sales")).alias("sales_shift"),
    )


def quarantine_tables(spark: SparkSession, base_dir: str) -> tuple[Table, Table]:
    """Return the accepted and quarantine tables in `base_dir`, which share a commit log for atomic updates."""
    commit_log = CommitLog(spark, f"{base_dir}/commits")
    return (
        Table(
            spark, f"{base_dir}/accepted", ACCEPTED_SCHEMA, shared_journal=commit_log
        ),
        Table(
            spark,
            f"{base_dir}/quarantine",
            QUARANTINE_SCHEMA,
            shared_journal=commit_log,
        ),
    )


def quarantine_sales(silver: Layer, accepted: Table, quarantine: Table) -> None:
    """Split silver sales into valid and invalid lines, and atomically overwrite the `quarantine_tables` with them."""
    lines = silver[SALES].withColumn("product", normalize_key("sls_prd_key"))
    products = filter_current_products(silver[PRODUCTS]).select(
        normalize_key("prd_key").alias("product")
    )
    customers = silver[CUSTOMERS].select(col("cst_id").alias("sls_cust_id"))
    flagged = flag_key_exists(lines, products, "product", "known_product")
    flagged = flag_key_exists(
        flagged, customers, "sls_cust_id", "known_customer", keys_like=lines
    )
    quarantine_rules = {
        "no_order_date": isnull("sls_order_dt"),
        "date_order": has_misordered_sales_dates(),
        "amounts": has_invalid_sales_amounts(),
        "unknown_product": ~col("known_product"),
        "unknown_customer": ~col("known_customer"),
    }
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in quarantine_rules.items()),
    )
    validated = flagged.select(*ACCEPTED_SCHEMA.names, reasons.alias("reasons"))
    accepted_draft, quarantine_draft = accepted.draft_sorted_out(
        validated, col("reasons") != "", quarantine
    )
    commit_atomically({accepted: accepted_draft, quarantine: quarantine_draft})


def find_price_outliers(sales: DataFrame, factor: int) -> DataFrame:
    """Return cleaned sales lines priced more than `factor` times above or below their product's median price.

    An outlier can still be internally consistent, for example when both price and amount were entered in cents.
    """
    price = col("sls_price")
    median = col("median_price")
    priced_lines = sales.withColumn("product", normalize_key("sls_prd_key")).filter(
        col("product").isNotNull() & (price > 0)
    )
    histogram = materialize(priced_lines.groupBy("product", "sls_price").count())
    medians = materialize(
        compute_percentiles(
            histogram, ["product"], "sls_price", "count", {"median_price": 50}
        )
    )
    return (
        lookup_join(priced_lines, medians, "product", "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_price", "median_price"
        )
    )
