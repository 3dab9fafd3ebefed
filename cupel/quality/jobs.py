"""Data quality and profiling jobs. Each treats the tables in a data directory as the bronze layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.faults import is_implausible_birthdate
from cupel.functions.text import normalize_key
from cupel.operators.ordering import get_first_per_key, add_row_number_per_key
from cupel.operators.shaping import prepend_labels, union_by_name
from cupel.plans.gold import StarSchema, read_star
from cupel.plans.silver import customer_dedup_order, read_silver, build_silver_layer
from cupel.plans.silver_load import load_silver
from cupel.plans.workflows import append_with_checks, find_stored_violations
from cupel.quality import checks, profiles, relationships, sales
from cupel.quality.deliveries import detect_volume_drift
from cupel.quality.report import WHITESPACE_CHECK_COLUMNS, PRIMARY_KEYS, QualityChecker
from cupel.schemas import (
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    GOLD,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER,
)
from cupel.sources.inputs import (
    SNAPSHOT_TIME,
    Layer,
    read_archive,
    read_bronze,
    read_changes,
)
from cupel.sources.scratch import new_scratch_path
from cupel.sources.warehouse import create_scratch_warehouse

# Categorical columns that should contain only a small set of known values.
CODED_COLUMNS = {
    (BRONZE, CUSTOMERS): ("cst_gndr", "cst_marital_status"),
    (BRONZE, PRODUCTS): ("prd_line",),
    (BRONZE, DEMOGRAPHICS): ("gen",),
    (BRONZE, LOCATIONS): ("cntry",),
    (BRONZE, CATEGORIES): ("cat", "subcat", "maintenance"),
    (SILVER, CUSTOMERS): ("cst_gndr", "cst_marital_status"),
    (SILVER, DEMOGRAPHICS): ("gen",),
    (SILVER, LOCATIONS): ("cntry",),
}


def quality_report(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the violations for each of the 21 checks, before and after cleansing."""
    layers = _layers(spark, data_dir, load_time)
    return QualityChecker(layers[BRONZE], layers[SILVER], load_time.date()).report()


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null customer and product IDs. Silver should have none."""
    layers = _layers(spark, data_dir)
    return union_by_name(
        prepend_labels(
            checks.find_primary_key_violations(layers[layer][name], key),
            layer=layer,
            table_name=name,
        )
        for (layer, name), key in PRIMARY_KEYS.items()
    )


def check_whitespace(
    spark: SparkSession, data_dir: str, include_trailing: bool = False
) -> DataFrame:
    """Find names and category labels with leading (optionally trailing) spaces. Silver should have none."""
    layers = _layers(spark, data_dir)
    return union_by_name(
        prepend_labels(
            checks.find_untrimmed_values(
                layers[layer][name], columns, include_trailing
            ),
            layer=layer,
            table_name=name,
        )
        for (layer, name), columns in WHITESPACE_CHECK_COLUMNS.items()
    )


def check_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product versions with a null or negative cost."""
    products_df = read_bronze(spark, data_dir)[PRODUCTS]
    return products_df.filter(checks.has_invalid_product_cost()).select(
        "prd_id", "prd_key", "prd_cost"
    )


def check_product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product versions that end before they start. These are why silver recomputes end dates."""
    return read_bronze(spark, data_dir)[PRODUCTS].filter(
        checks.has_misordered_product_dates()
    )


def check_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines in each layer ordered after their ship or due date, with dates as yyyyMMdd integers."""
    return checks.find_misordered_sales(read_bronze(spark, data_dir)[SALES])


def check_sales_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order, ship and due dates that are zero, malformed or out of range."""
    return checks.find_out_of_range_sales_dates(read_bronze(spark, data_dir)[SALES])


def check_sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid raw combinations of amount, quantity and price, sorted by their repaired values."""
    invalid_df = read_bronze(spark, data_dir)[SALES].filter(
        checks.has_invalid_sales_amounts()
    )
    return checks.preview_amount_repairs(invalid_df).orderBy(
        "sls_sales", "sls_quantity", "sls_price"
    )


def preview_sales_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a second repair pass over the silver amounts. The repair is not always idempotent."""
    return checks.preview_amount_repairs(read_silver(spark, data_dir)[SALES])


def check_birthdate_range(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find the distinct implausible birthdates in each layer. Cleansing removes only future dates."""
    is_implausible = is_implausible_birthdate(col("bdate"), load_time.date())
    return union_by_name(
        prepend_labels(
            tables[DEMOGRAPHICS].filter(is_implausible).select("bdate"), layer=layer
        )
        for layer, tables in _layers(spark, data_dir, load_time).items()
    ).distinct()


def check_orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ERP locations whose cleaned ID matches no CRM customer, using SQL NOT IN semantics."""
    silver = read_silver(spark, data_dir)
    return checks.find_orphan_locations(silver[LOCATIONS], silver[CUSTOMERS])


def customer_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw customer records by recency within each ID and flag those that the silver load keeps."""
    ranked_df = add_row_number_per_key(
        read_bronze(spark, data_dir)[CUSTOMERS],
        ["cst_id"],
        customer_dedup_order(),
        "flag_last",
    )
    return ranked_df.withColumn(
        "kept", (col("flag_last") == 1) & col("cst_id").isNotNull()
    )


def preview_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer ID, before cleansing. Null IDs form a single group."""
    return get_first_per_key(
        read_bronze(spark, data_dir)[CUSTOMERS], ["cst_id"], customer_dedup_order()
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every table in all three layers, as a first sanity check after a load."""
    layers = _layers(spark, data_dir)
    counts = {
        (layer, name): df.groupBy().count()
        for layer in layers
        for name, df in layers[layer].items()
    }
    counts |= {
        (GOLD, name): count_df
        for name, count_df in StarSchema(layers[SILVER]).row_counts().items()
    }
    return union_by_name(
        prepend_labels(count_df.toDF("row_count"), layer=layer, table_name=name)
        for (layer, name), count_df in counts.items()
    )


def check_delivery_volumes(
    spark: SparkSession, data_dir: str, threshold_percent: int = 20
) -> DataFrame:
    """Compare each extract's line count with the previous delivery to detect missing or truncated exports."""
    return detect_volume_drift(read_archive(spark, data_dir), threshold_percent)


def profile_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted value counts for categorical columns before and after cleansing, to reveal unmapped values."""
    layers = _layers(spark, data_dir)
    value_counts_df = union_by_name(
        prepend_labels(
            profiles.count_values(layers[layer][name], columns),
            layer=layer,
            table_name=name,
        )
        for (layer, name), columns in CODED_COLUMNS.items()
    )
    return value_counts_df.orderBy("layer", "table_name", "column_name", "value")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and maximum string length of every raw column."""
    return profiles.compute_column_statistics(read_bronze(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column. Cheap enough to run nightly."""
    bronze = read_bronze(spark, data_dir)
    return union_by_name(
        prepend_labels(profiles.estimate_cardinalities(df), table_name=name)
        for name, df in bronze.items()
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find heavy-hitter customers and products in sales. The default catches every key on at least 1% of lines."""
    keys = {
        "sls_cust_id": col("sls_cust_id"),
        "sls_prd_key": normalize_key("sls_prd_key"),
    }
    return profiles.find_heavy_hitters(
        read_bronze(spark, data_dir)[SALES], keys, min_share
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched, orphaned, missing and ambiguous keys for each of the model's five relationships."""
    return relationships.check_referential_integrity(read_silver(spark, data_dir))


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys that fan out dimension and fact rows, with the extra rows that each causes."""
    return relationships.find_fanout_keys(read_silver(spark, data_dir))


def check_sales_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and customer keys in sales that have no dimension match, with their unattributed revenue."""
    return relationships.find_orphan_sales_keys(read_silver(spark, data_dir))


def gender_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the ERP gender fills in a missing CRM value, and how often the two sources conflict."""
    silver = read_silver(spark, data_dir)
    return relationships.compare_gender_sources(silver[CUSTOMERS], silver[DEMOGRAPHICS])


def check_order_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw orders with duplicate lines or products, or with more than one customer or order date."""
    return sales.find_inconsistent_orders(read_bronze(spark, data_dir)[SALES])


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales across bronze, silver and gold, attributing differences to repairs and join fan-out."""
    return sales.reconcile_by_month(
        read_bronze(spark, data_dir)[SALES], read_star(spark, data_dir)
    )


def sales_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what the amount repair changes and leaves invalid, by raw amount, quantity and price status."""
    return sales.summarize_repair_impact(read_bronze(spark, data_dir)[SALES])


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cleaned sales into accepted and quarantine tables, and return the quarantined rows with reasons."""
    accepted_table, quarantine_table = sales.quarantine_tables(
        spark, new_scratch_path(spark, "checked_sales")
    )
    sales.quarantine_sales(
        read_silver(spark, data_dir), accepted_table, quarantine_table
    )
    return quarantine_table.read()


def check_stored_silver(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a full load followed by a manual append, and return the violations in silver, such as duplicate IDs."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.attach_bronze(data_dir)
    load_silver(warehouse, load_time)
    warehouse.append(BRONZE, {CUSTOMERS: read_changes(spark, data_dir)[CUSTOMERS]})
    append_with_checks(warehouse, load_time)
    return find_stored_violations(warehouse, load_time.date())


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Find cleaned sales lines priced more than `factor` times above or below their product's median."""
    return sales.find_price_outliers(read_silver(spark, data_dir)[SALES], factor)


def _layers(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> dict[str, Layer]:
    bronze = read_bronze(spark, data_dir)
    return {BRONZE: bronze, SILVER: build_silver_layer(bronze, load_time)}
