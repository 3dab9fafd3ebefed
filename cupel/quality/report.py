"""Data quality report with violation counts for all bronze and silver checks.

Silver may still have violations: implausibly old birthdates and out-of-order dates are reported but not repaired.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cupel.functions import faults
from cupel.operators.shaping import prepend_labels, union_by_name
from cupel.plans.silver import clean_locations
from cupel.quality import checks
from cupel.schemas import (
    BIGINT,
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SILVER,
    TABLES,
    TEXT,
    make_schema,
)
from cupel.sources.inputs import Layer

REPORT_SCHEMA = make_schema(
    layer=TEXT, table_name=TEXT, check_name=TEXT, violations=BIGINT
)

PRIMARY_KEYS = {
    (BRONZE, CUSTOMERS): "cst_id",
    (BRONZE, PRODUCTS): "prd_id",
    (SILVER, CUSTOMERS): "cst_id",
}

# User-facing text columns, where leading or trailing spaces would be visible.
WHITESPACE_CHECK_COLUMNS = {
    (BRONZE, CUSTOMERS): ("cst_firstname", "cst_lastname"),
    (BRONZE, PRODUCTS): ("prd_nm",),
    (BRONZE, CATEGORIES): ("cat", "subcat", "maintenance"),
    (SILVER, CUSTOMERS): ("cst_firstname", "cst_lastname"),
}


def build_row_checks(today: date) -> dict[tuple[str, str], dict[str, Column]]:
    """Return the violation conditions of the row-level checks, keyed by layer and table."""

    def is_untrimmed(column_name: str) -> Column:
        return faults.has_untrimmed_spaces(col(column_name))

    name_checks = {
        "firstname_spaces": is_untrimmed("cst_firstname"),
        "lastname_spaces": is_untrimmed("cst_lastname"),
    }
    birthdate_check = {
        "birthdate": faults.is_implausible_birthdate(col("bdate"), today)
    }
    date_order_check = {"date_order": checks.has_misordered_sales_dates()}
    return {
        (BRONZE, CUSTOMERS): name_checks,
        (BRONZE, PRODUCTS): {
            "name_spaces": is_untrimmed("prd_nm"),
            "cost": checks.has_invalid_product_cost(),
            "date_order": checks.has_misordered_product_dates(),
        },
        (BRONZE, SALES): {
            "order_dt": faults.is_implausible_date_number(col("sls_order_dt")),
            "ship_dt": faults.is_implausible_date_number(col("sls_ship_dt")),
            "due_dt": faults.is_implausible_date_number(col("sls_due_dt")),
            "order_dt_not_positive": col("sls_order_dt") <= 0,
            **date_order_check,
            "consistency": checks.has_invalid_sales_amounts(),
        },
        (BRONZE, DEMOGRAPHICS): birthdate_check,
        (BRONZE, CATEGORIES): {
            "spaces": is_untrimmed("cat")
            | is_untrimmed("subcat")
            | is_untrimmed("maintenance")
        },
        (SILVER, CUSTOMERS): name_checks,
        (SILVER, SALES): date_order_check,
        (SILVER, DEMOGRAPHICS): birthdate_check,
    }


class QualityChecker:
    """Runs the data quality checks on a snapshot of the bronze and silver layers as of `today`."""

    def __init__(self, bronze: Layer, silver: Layer, today: date):
        self._layers = {BRONZE: bronze, SILVER: silver}
        self._row_checks = build_row_checks(today)

    def report(self) -> DataFrame:
        """Return one row per check with its violation count, including checks with no violations."""
        return union_by_name(
            prepend_labels(counts, layer=layer, table_name=table_name)
            for layer in self._layers
            for table_name in TABLES
            for counts in self._counts(layer, table_name)
        )

    def violations(self, layer: str, table_name: str) -> int:
        """Return the total violation count across all checks for one table."""
        counts = self._counts(layer, table_name)
        return (
            union_by_name(counts).agg(F.sum("violations")).first()[0] if counts else 0
        )

    def _counts(self, layer: str, table_name: str) -> list[DataFrame]:
        """Return DataFrames of `check_name` and `violations`. A table's row-level checks share one scan."""
        tables, counts = self._layers[layer], []
        if primary_key := PRIMARY_KEYS.get((layer, table_name)):
            counts.append(
                _count_violations(
                    "primary_key",
                    checks.find_primary_key_violations(tables[table_name], primary_key),
                )
            )
        if conditions := self._row_checks.get((layer, table_name)):
            wide_counts = tables[table_name].agg(
                *(
                    count_if(condition).alias(check_name)
                    for check_name, condition in conditions.items()
                )
            )
            counts.append(
                wide_counts.unpivot([], list(conditions), "check_name", "violations")
            )
        if (layer, table_name) == (BRONZE, LOCATIONS):
            orphans = checks.find_orphan_locations(
                clean_locations(tables[table_name]), self._layers[SILVER][CUSTOMERS]
            )
            counts.append(_count_violations("orphans", orphans))
        return counts


def find_silver_violations(silver: Layer, today: date) -> DataFrame:
    """List the violations of each silver check, with a row count per `record_key` and invalid `value`.

    A table's row-level checks share one scan.
    """
    record_keys = {CUSTOMERS: "cst_id", SALES: "sls_ord_num", DEMOGRAPHICS: "cid"}
    reported_values = {
        "firstname_spaces": col("cst_firstname"),
        "lastname_spaces": col("cst_lastname"),
        "date_order": array_join(
            array(*SALES_DATE_COLUMNS).cast("array<string>"), ",", ""
        ),
        "birthdate": col("bdate").cast("string"),
    }
    key_violations = checks.find_primary_key_violations(
        silver[CUSTOMERS], PRIMARY_KEYS[SILVER, CUSTOMERS]
    )
    key_violations = key_violations.select(
        col("key_value").cast("string").alias("record_key"), "tot_count"
    )
    violation_dfs = []
    for table_name, key_column in record_keys.items():
        violation_structs = (
            when(
                condition,
                struct(
                    lit(check_name).alias("check_name"),
                    reported_values[check_name].alias("value"),
                ),
            )
            for check_name, condition in build_row_checks(today)[
                SILVER, table_name
            ].items()
        )
        failed_checks = inline(array_compact(array(*violation_structs)))
        violations = silver[table_name].select(
            col(key_column).cast("string").alias("record_key"), failed_checks
        )
        violation_counts = violations.groupBy("check_name", "record_key", "value").agg(
            count("*").alias("tot_count")
        )
        violation_dfs.append(prepend_labels(violation_counts, table_name=table_name))
    return union_by_name(
        [
            *violation_dfs,
            prepend_labels(
                key_violations, table_name=CUSTOMERS, check_name="primary_key"
            ),
        ]
    )


def _count_violations(check_name: str, violations: DataFrame) -> DataFrame:
    return prepend_labels(
        violations.agg(count("*").alias("violations")), check_name=check_name
    )
