"""Job entry points that run the loads and build the star schema for a data directory.

Each job uses its own warehouse or table in scratch storage, and returns either the data it wrote or a report.
"""

from dataclasses import astuple
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.types import BooleanType

from cupel.functions.dates import date_literal
from cupel.operators.shaping import prepend_labels, merge_by_key, union_by_name
from cupel.plans.bronze_load import load_bronze
from cupel.plans.dictionary import describe_star
from cupel.plans.gold import (
    CUSTOMER_DIMENSION,
    FACT,
    PRODUCT_DIMENSION,
    StarSchema,
    read_star,
)
from cupel.plans.loading import FAILED, LOADED, LoadFailed, audit_trail, report_of
from cupel.plans.silver import build_silver_layer
from cupel.plans.silver_load import load_silver, resume_silver
from cupel.plans.stored_star import store_star
from cupel.plans.views import publish_views, read_view, build_wide_sales_from_views
from cupel.plans.workflows import (
    append_with_quarantine,
    append_with_checks,
    export_wide_sales,
    run_warehouse,
)
from cupel.quality.profiles import missing_value_aggregates
from cupel.schemas import (
    BIGINT,
    BRONZE,
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DATE,
    DEMOGRAPHICS,
    EXTRACT_NAMES,
    INT,
    LOAD_TIME_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER,
    STORED_PREFIX,
    TABLES,
    TEXT,
    make_schema,
)
from cupel.session import run_concurrently
from cupel.sources.archive import (
    filter_data_lines,
    delivery_date_from_path,
    restore_deliveries,
)
from cupel.sources.catalog import describe_tables
from cupel.sources.extracts import (
    TOO_LONG,
    find_files,
    parse_valid_lines,
    read_lines,
    validate_lines,
)
from cupel.sources.inputs import SNAPSHOT_TIME, read_archive, read_bronze, read_changes
from cupel.sources.scratch import new_scratch_path, create_literal_df
from cupel.sources.tables import stored
from cupel.sources.warehouse import (
    Warehouse,
    registered_scratch_warehouse,
    create_scratch_warehouse,
)

# For each gold table, the predicate that selects rows with no match in a lookup join.
_UNMATCHED_FILTERS = {
    CUSTOMER_DIMENSION.name: "country IS NULL",
    PRODUCT_DIMENSION.name: "category IS NULL",
    FACT: "product_key IS NULL OR customer_key IS NULL",
}


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, populate its bronze layer, reset it, and list the columns of the resulting tables."""
    with registered_scratch_warehouse(spark) as warehouse:
        warehouse.append(BRONZE, read_bronze(spark, data_dir))
        warehouse.set_up(reset=True)
        return describe_tables(spark, warehouse.databases())


def bronze_ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid lines of every delivered customer file as typed rows, preserving stray spaces and quotes."""
    return _ingest_tables(spark, data_dir, CUSTOMERS)[0]


def bronze_ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid lines of every delivered product file as typed rows. Dates without a time parse as midnight."""
    return _ingest_tables(spark, data_dir, PRODUCTS)[0]


def bronze_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid lines of every delivered sales file as typed rows, leaving dates as integers."""
    return _ingest_tables(spark, data_dir, SALES)[0]


def bronze_ingest_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and union the valid lines of the three ERP extracts, each populating only its own columns."""
    table_names = (DEMOGRAPHICS, LOCATIONS, CATEGORIES)
    return union_by_name(
        df.select(
            "delivery_date",
            lit(EXTRACT_NAMES[table_name]).alias("extract_name"),
            *BRONZE_SCHEMAS[table_name].names
        )
        for table_name, df in zip(
            table_names, _ingest_tables(spark, data_dir, *table_names), strict=True
        )
    )


def bronze_reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every delivered line that fails schema validation, with the rejection reason."""
    lines = filter_data_lines(read_archive(spark, data_dir)).drop("line_no")
    return stored(
        validate_lines(lines).filter(col("reason").isNotNull()), "rejected_lines"
    )


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archived delivery into bronze, oldest first, and report every step of each load."""
    warehouse = create_scratch_warehouse(spark)
    records, rows_after = [], dict.fromkeys(TABLES, 0)
    for day, source_dir in _restore_to_scratch(read_archive(spark, data_dir)).items():
        report = report_of(partial(load_bronze, warehouse, source_dir, day.isoformat()))
        rows_after |= {
            step.table_name: step.rows_written
            for step in report.steps
            if step.status == LOADED
        }
        for step_no, step in enumerate(report.steps, start=1):
            table_name = step.table_name
            records.append(
                (
                    day,
                    table_name,
                    step_no,
                    step.status,
                    step.good_rows,
                    step.bad_rows,
                    rows_after[table_name],
                )
            )
    schema = make_schema(
        delivery_date=DATE,
        table_name=TEXT,
        step=INT,
        status=TEXT,
        good_lines=BIGINT,
        bad_lines=BIGINT,
        rows_after=BIGINT,
    )
    return create_literal_df(spark, records, schema)


def load_audit(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load bronze and then silver for each archived delivery, and return the audit trail without timing columns."""
    warehouse = create_scratch_warehouse(spark)
    for day, source_dir in _restore_to_scratch(read_archive(spark, data_dir)).items():
        _load_delivery(warehouse, source_dir, day, load_time)
    delivery_date = col("batch").cast("date").alias("delivery_date")
    return audit_trail(warehouse).select(
        delivery_date, "layer", "table_name", "status", "rows_written", "error_message"
    )


def warehouse_reclaim_storage(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load every archived delivery, vacuum the overwritten data, and report each table's storage footprint."""
    root = new_scratch_path(spark, "warehouse")
    for day, source_dir in _restore_to_scratch(read_archive(spark, data_dir)).items():
        _load_delivery(Warehouse(spark, root).set_up(), source_dir, day, load_time)
    warehouse = Warehouse(spark, root).set_up()
    warehouse.free_unused()

    steps = audit_trail(warehouse).filter(col("table_name").isin(*TABLES))
    metrics = [
        steps.groupBy("layer", "table_name").agg(
            F.sum("rows_written").alias("rows_loaded")
        )
    ]
    for layer in (BRONZE, SILVER):
        for table_name in TABLES:
            table = warehouse.table(layer, table_name)
            row_count_df = table.read().agg(count("*").alias("row_count"))
            metrics += [
                prepend_labels(df, layer=layer, table_name=table_name)
                for df in (row_count_df, table.footprint())
            ]
    return merge_by_key(metrics, ["layer", "table_name"]).fillna({"rows_loaded": 0})


def warehouse_files_to_gold(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the latest delivery into a new warehouse and return its wide sales, or no rows if bronze rejects it."""
    archive = read_archive(spark, data_dir)
    (latest_date,) = archive.agg(F.max("delivery_date")).first()
    source_dirs = _restore_to_scratch(
        archive.filter(col("delivery_date") == lit(latest_date))
    )
    with registered_scratch_warehouse(spark) as warehouse:
        try:
            run_warehouse(
                warehouse,
                source_dirs.get(latest_date) or new_scratch_path(spark, "no-delivery"),
                load_time,
            )
        except LoadFailed as error:
            if not error.is_refusal:
                raise
            return StarSchema(warehouse.layer(SILVER)).wide_sales()
        return build_wide_sales_from_views(warehouse)


def silver_crm_cust_info(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load cleansed customers, deduplicated to the latest record per id, with trimmed names and expanded codes."""
    return _reload_silver_table(spark, data_dir, CUSTOMERS, load_time)


def silver_crm_prd_info(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the cleansed product history, in which each version ends the day before the next one starts."""
    return _reload_silver_table(spark, data_dir, PRODUCTS, load_time)


def silver_crm_sales_details(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load cleansed sales lines with parsed dates and corrected amounts. `strict` fails on a malformed date."""
    return _reload_silver_table(spark, data_dir, SALES, load_time, strict)


def silver_erp_cust_az12(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load cleansed ERP demographics, with keys in CRM format and birthdates after the load date set to null."""
    return _reload_silver_table(spark, data_dir, DEMOGRAPHICS, load_time)


def silver_erp_loc_a101(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load cleansed ERP locations, with keys in CRM format and country codes expanded to names."""
    return _reload_silver_table(spark, data_dir, LOCATIONS, load_time)


def silver_erp_px_cat_g1v2(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the category lookup unchanged, adding the load timestamp."""
    return _reload_silver_table(spark, data_dir, CATEGORIES, load_time)


def silver_load(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load all silver tables, and report the rows read, rows written and remaining missing values for each."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.attach_bronze(data_dir)
    report = load_silver(warehouse, load_time)
    bronze = warehouse.layer(BRONZE)
    silver = warehouse.layer(SILVER)
    metrics = []
    for step_no, step in enumerate(report.steps, start=1):
        table_name = step.table_name
        read_metrics = bronze[table_name].agg(count("*").alias("rows_read"))
        write_metrics = silver[table_name].agg(
            count("*").alias("rows_written"),
            *missing_value_aggregates(silver[table_name].schema)
        )
        metrics += [
            prepend_labels(df, table_name=table_name, step=step_no)
            for df in (read_metrics, write_metrics)
        ]
    return merge_by_key(metrics, ["table_name", "step"])


def silver_load_restart(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reload silver in strict mode after the next CRM batch, then resume any unfinished steps in non-strict mode."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.attach_bronze(data_dir)
    load_silver(warehouse, load_time)
    warehouse.append(BRONZE, read_changes(spark, data_dir))
    runs = {
        1: lambda: load_silver(warehouse, load_time, strict=True),
        # Reopen the warehouse from its root path alone to simulate a process restart.
        2: lambda: resume_silver(
            Warehouse(spark, warehouse.root).set_up(), strict=False
        ),
    }
    records = []
    for run_no, run in runs.items():
        steps, rows_after = report_of(run).steps, warehouse.row_counts(SILVER)
        records += [
            (run_no, step.table_name, step.status, rows_after[step.table_name])
            for step in steps
        ]
    return create_literal_df(
        spark,
        records,
        make_schema(run_no=INT, table_name=TEXT, status=TEXT, rows_after=BIGINT),
    )


def silver_checked_append(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the manual append on an already populated silver layer, and report row counts and quality violations."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.attach_bronze(data_dir)
    load_silver(warehouse, load_time)
    results = append_with_checks(warehouse, load_time)
    schema = make_schema(
        table_name=TEXT,
        rows_before=BIGINT,
        rows_inserted=BIGINT,
        rows_after=BIGINT,
        bronze_violations=BIGINT,
        silver_violations=BIGINT,
    )
    return create_literal_df(spark, map(astuple, results), schema)


def silver_guarded_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery's cleansed lines to silver, including overlong text, and count accepted and rejected rows."""
    warehouse = create_scratch_warehouse(spark)
    archive = read_archive(spark, data_dir)
    days = sorted(
        day for (day,) in archive.select("delivery_date").distinct().collect()
    )

    def append_deliveries(table_name: str) -> DataFrame:
        lines = filter_data_lines(archive).filter(
            col("extract_name") == EXTRACT_NAMES[table_name]
        )
        records = []
        for day in days:
            load_time = datetime.combine(day, time())
            schema = BRONZE_SCHEMAS[table_name]
            raw_df = parse_valid_lines(
                lines.filter(col("delivery_date") == date_literal(day)),
                schema,
                [TOO_LONG],
            )
            cleansed_df = build_silver_layer(
                {table_name: raw_df.select(*schema.names)}, load_time
            )[table_name].drop(LOAD_TIME_COLUMN)
            result = append_with_quarantine(
                warehouse, table_name, cleansed_df, load_time
            )
            records.append(
                (
                    day,
                    result.stored + result.set_aside,
                    result.set_aside,
                    result.refusal is not None,
                )
            )
        report_schema = make_schema(
            delivery_date=DATE,
            offered_rows=BIGINT,
            too_long_rows=BIGINT,
            refused=BooleanType(),
        )
        load_date = col(LOAD_TIME_COLUMN).cast("date").alias("delivery_date")
        loaded_counts = (
            warehouse.table(SILVER, table_name)
            .read()
            .groupBy(load_date)
            .agg(count("*").alias("stamped_rows"))
        )
        return prepend_labels(
            union_by_name(
                [create_literal_df(spark, records, report_schema), loaded_counts]
            ),
            table_name=table_name,
        )

    metrics = run_concurrently(spark, append_deliveries, TABLES)
    return merge_by_key(metrics, ["delivery_date", "table_name"]).fillna(
        {"stamped_rows": 0}
    )


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: CRM customers enriched with the ERP's birthdate, country and fallback gender."""
    return read_star(spark, data_dir).keyed(CUSTOMER_DIMENSION)


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: the current version of each product, with its category."""
    return read_star(spark, data_dir).keyed(PRODUCT_DIMENSION)


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact: every cleansed sales line with its product and customer surrogate keys."""
    return read_star(spark, data_dir).fact_sales()


def gold_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one denormalized reporting table with customer and product attributes."""
    return export_wide_sales(
        create_scratch_warehouse(spark), read_star(spark, data_dir)
    )


def gold_publish_views(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the views once, and count total and incomplete rows before and after loading the next CRM batch."""
    with registered_scratch_warehouse(spark) as warehouse:
        warehouse.attach_bronze(data_dir)
        load_silver(warehouse, load_time)
        publish_views(warehouse)
        records = _count_view_completeness(warehouse, stage=1)
        warehouse.append(BRONZE, read_changes(spark, data_dir))
        load_silver(warehouse, load_time)
        records += _count_view_completeness(warehouse, stage=2)
    schema = make_schema(
        stage=INT, view_name=TEXT, row_count=BIGINT, incomplete_rows=BIGINT
    )
    return create_literal_df(spark, records, schema)


def gold_store_star(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Materialize the three gold tables, for data too large to rebuild per query, and count total and incomplete rows."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.attach_bronze(data_dir)
    load_silver(warehouse, load_time)
    return union_by_name(
        prepend_labels(
            _completeness_counts(view, table.read()), table_name=STORED_PREFIX + view
        )
        for view, table in store_star(warehouse).items()
    )


def gold_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data dictionary for gold consumers: the type, description and null count of every column."""
    return describe_star(read_star(spark, data_dir))


def _completeness_counts(view: str, df: DataFrame) -> DataFrame:
    return df.agg(
        count("*").alias("row_count"),
        count_if(expr(_UNMATCHED_FILTERS[view])).alias("incomplete_rows"),
    )


def _count_view_completeness(warehouse: Warehouse, stage: int) -> list[tuple]:
    """Count all views in one query, so that each dimension's scans and shuffles are reused for the fact."""
    counts = union_by_name(
        prepend_labels(
            _completeness_counts(view, read_view(warehouse, view)), view_name=view
        )
        for view in _UNMATCHED_FILTERS
    )
    return [
        (stage, row.view_name, row.row_count, row.incomplete_rows)
        for row in counts.collect()
    ]


def _reload_silver_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    load_time: datetime,
    strict: bool = False,
) -> DataFrame:
    table = create_scratch_warehouse(spark).table(SILVER, table_name)
    table.replace(
        build_silver_layer(read_bronze(spark, data_dir), load_time, strict)[table_name]
    )
    return table.read()


def _load_delivery(
    warehouse: Warehouse, source_dir: str, day: date, load_time: datetime
) -> None:
    report = report_of(partial(load_bronze, warehouse, source_dir, day.isoformat()))
    if report.overall.status != FAILED:
        report_of(partial(load_silver, warehouse, load_time, batch=report.batch))


def _restore_to_scratch(archive: DataFrame) -> dict[date, str]:
    return restore_deliveries(
        archive, new_scratch_path(archive.sparkSession, "deliveries")
    )


def _ingest_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Write and return the valid lines from all files of each given table, with no limit on malformed lines."""
    extract_filter = col("extract_name").isin(
        *(EXTRACT_NAMES[table_name] for table_name in table_names)
    )
    source_dirs = _restore_to_scratch(
        read_archive(spark, data_dir).filter(extract_filter)
    )
    deliveries = [find_files(spark, source_dir) for source_dir in source_dirs.values()]

    def ingest_table(table_name: str) -> DataFrame:
        schema = BRONZE_SCHEMAS[table_name]
        paths = [path for files in deliveries for path in files[table_name]]
        df = parse_valid_lines(read_lines(spark, paths), schema)
        return stored(
            df.select(
                delivery_date_from_path("source_file").alias("delivery_date"),
                *schema.names
            ),
            table_name,
        )

    return run_concurrently(spark, ingest_table, table_names)
