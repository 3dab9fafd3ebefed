"""Orchestration of loads and quality checks: the nightly file-to-gold pipeline, the gold export and manual loads."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from cupel.plans.bronze_load import load_bronze
from cupel.plans.gold import StarSchema
from cupel.plans.loading import LoadReport
from cupel.plans.silver import build_silver_layer
from cupel.plans.silver_load import load_silver
from cupel.plans.views import publish_views
from cupel.quality.report import REPORT_SCHEMA, QualityChecker, find_silver_violations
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
    SILVER_SCHEMAS,
    WIDE_SALES,
)
from cupel.session import limit_task_size, run_concurrently
from cupel.sources.scratch import materialize_temporarily
from cupel.sources.tables import Table, TextTooLongError
from cupel.sources.warehouse import OPERATIONS, Warehouse

log = logging.getLogger(__name__)

# Locations are validated against silver customers, so they must load after them. The other tables are independent.
_APPEND_SEQUENCES = (
    (CUSTOMERS, LOCATIONS),
    (PRODUCTS,),
    (SALES,),
    (DEMOGRAPHICS,),
    (CATEGORIES,),
)


@dataclass(frozen=True)
class CheckedAppendResult:
    """Row and violation counts from `append_with_checks` for one silver table."""

    table_name: str
    rows_before: int
    rows_inserted: int
    rows_after: int
    bronze_violations: int
    silver_violations: int


@dataclass(frozen=True)
class InsertResult:
    """Inserted and quarantined row counts from `append_with_quarantine`, and the error that triggered quarantine."""

    stored: int
    set_aside: int = 0
    refusal: TextTooLongError | None = None


def run_warehouse(
    warehouse: Warehouse,
    source_dir: str,
    load_time: datetime | None = None,
    batch: str | None = None,
) -> list[LoadReport]:
    """Load a directory of CSV extracts into bronze and silver, then publish the star schema.

    A failed load raises `LoadFailed` and skips the remaining stages. Quality violations are recorded but never
    fail the run.
    """
    load_time = load_time or datetime.now()
    warehouse.set_up()
    bronze_report = load_bronze(warehouse, source_dir, batch)
    silver_report = load_silver(warehouse, load_time, batch=bronze_report.batch)
    check_warehouse(warehouse, load_time.date())
    publish_views(warehouse)
    return [bronze_report, silver_report]


def export_wide_sales(
    warehouse: Warehouse, star: StarSchema | None = None
) -> DataFrame:
    """Overwrite and return the gold table `sales_wide`, denormalized from `star` (by default the warehouse's)."""
    table = warehouse.table(GOLD, WIDE_SALES)
    star = star or StarSchema(warehouse.layer(SILVER))
    # A large product catalog overflows Parquet's dictionary encoding. Product strings then only compress well
    # if each product's rows are adjacent.
    with limit_task_size(warehouse.spark, star.lines().count()):
        table.replace(star.wide_sales().sortWithinPartitions("product_key"))
    return table.read()


def check_warehouse(warehouse: Warehouse, today: date) -> DataFrame:
    """Run all quality checks on the stored bronze and silver tables, then save and return the report."""
    checker = QualityChecker(warehouse.layer(BRONZE), warehouse.layer(SILVER), today)
    _report_table(warehouse).replace(checker.report())
    return read_quality_report(warehouse)


def read_quality_report(warehouse: Warehouse) -> DataFrame:
    """Read the report from the latest `check_warehouse` run."""
    return _report_table(warehouse).read()


def find_stored_violations(warehouse: Warehouse, today: date) -> DataFrame:
    """Return the records in the stored silver tables that fail a quality check, without modifying any data."""
    return find_silver_violations(warehouse.layer(SILVER), today)


def append_with_quarantine(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    load_time: datetime | None = None,
) -> InsertResult:
    """Append cleaned rows to a silver table, quarantining any that exceed its length limits in `overlong_rows_table`.

    Rows without a load time get `load_time`, which defaults to the current time.
    """
    table = warehouse.table(SILVER, table_name)
    load_time = load_time or datetime.now()
    try:
        return InsertResult(table.append(df, load_time))
    except TextTooLongError as error:
        log.warning("silver %s: refused: %s", table_name, error)
        with materialize_temporarily(df) as staged_df:
            quarantined_count = overlong_rows_table(warehouse, table_name).append(
                staged_df.filter(table.is_too_long()), load_time
            )
            return InsertResult(
                table.append(staged_df.filter(~table.is_too_long()), load_time),
                quarantined_count,
                error,
            )


def overlong_rows_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return the quarantine table of untruncated rows that exceeded a silver table's string length limits."""
    return warehouse.table(
        OPERATIONS, f"overlong_{table_name}", SILVER_SCHEMAS[table_name]
    )


def append_with_checks(
    warehouse: Warehouse,
    load_time: datetime,
    tables_to_recreate: Collection[str] = (PRODUCTS, SALES),
) -> list[CheckedAppendResult]:
    """For each table, check bronze, append its cleaned rows to silver, then check the updated silver table.

    Intended for manual runs while developing cleansing rules. Silver is not truncated, so previously loaded rows
    are duplicated, except in `tables_to_recreate`. Violations never block an insert.
    """
    bronze = warehouse.layer(BRONZE)
    cleaned_tables = build_silver_layer(bronze, load_time)

    def count_violations(layer: str, name: str) -> int:
        return QualityChecker(
            bronze, warehouse.layer(SILVER), load_time.date()
        ).violations(layer, name)

    def append_table(name: str) -> CheckedAppendResult:
        table = warehouse.table(SILVER, name)
        rows_before = table.read().count()
        bronze_violations = count_violations(BRONZE, name)
        if name in tables_to_recreate:
            table = warehouse.redefine(SILVER, name)
        rows_inserted = table.append(cleaned_tables[name])
        rows_after = table.read().count()
        silver_violations = count_violations(SILVER, name)
        return CheckedAppendResult(
            name,
            rows_before,
            rows_inserted,
            rows_after,
            bronze_violations,
            silver_violations,
        )

    def append_sequentially(names: Sequence[str]) -> list[CheckedAppendResult]:
        return [append_table(name) for name in names]

    results_by_sequence = run_concurrently(
        warehouse.spark, append_sequentially, _APPEND_SEQUENCES
    )
    return [result for results in results_by_sequence for result in results]


def _report_table(warehouse: Warehouse) -> Table:
    return warehouse.table(OPERATIONS, "quality_report", REPORT_SCHEMA)
