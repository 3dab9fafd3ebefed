"""Tests for successful, failed and restarted loads and their audit records. All input is synthetic."""

from datetime import date, datetime

import pytest

from cupel.plans.bronze_load import load_bronze, read_rejected_lines
from cupel.plans.gold import FACT
from cupel.plans.views import read_view
from cupel.plans.workflows import read_quality_report, run_warehouse
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    TABLES,
)
from tests.support import row_multiset, write_extracts

LOAD_TIME = datetime(2025, 1, 1, 3, 30)
ONE_LINE_PER_TABLE = {
    CUSTOMERS: ["1,CU1, Ada,Lee,s,,2024-01-01"],
    PRODUCTS: ["5,AA-BB-P1,Tent,,M ,2023-01-01,2020-01-01 12:00:00"],
    SALES: ["SO1,p1,1,20240301,0,20240315,,2,-10"],
    DEMOGRAPHICS: ["NASCU1,1990-05-06,F"],
    LOCATIONS: ["CU-1,US"],
    CATEGORIES: ["AA_BB,Shelter,Tents,No"],
}
TWO_LINES_PER_TABLE = {
    name: lines * 2 for name, lines in ONE_LINE_PER_TABLE.items()
} | {CUSTOMERS: ["1,,,,,,", "2,,,,,,"]}


def get_step_statuses(report):
    return " ".join(step.status for step in report.steps)


def get_row_counts(warehouse, layer):
    return list(map(warehouse.row_counts(layer).get, TABLES))


def test_builds_star_schema_from_extracts_idempotently(warehouse, tmp_path):
    source_dir = write_extracts(tmp_path / "night", **ONE_LINE_PER_TABLE)
    for _ in range(2):
        run_warehouse(warehouse, source_dir, LOAD_TIME)
    customer = (
        1,
        1,
        "CU1",
        "Ada",
        "Lee",
        "United States",
        "Single",
        "Female",
        date(1990, 5, 6),
        date(2024, 1, 1),
    )
    product = (
        1,
        5,
        "P1",
        "Tent",
        "AA_BB",
        "Shelter",
        "Tents",
        "No",
        0,
        "Mountain",
        date(2023, 1, 1),
    )
    fact = ("SO1", 1, 1, date(2024, 3, 1), None, date(2024, 3, 15), 20, 2, None)
    for view, row in {
        "dim_customers": customer,
        "dim_products": product,
        FACT: fact,
    }.items():
        assert row_multiset(read_view(warehouse, view)) == row_multiset([row])
    quality_df = read_quality_report(warehouse)
    assert (quality_df.count(), quality_df.filter("violations > 0").count()) == (21, 6)


def test_quarantines_ten_malformed_lines_without_failing_load(warehouse, tmp_path):
    source_dir = write_extracts(
        tmp_path / "night", **{SALES: ONE_LINE_PER_TABLE[SALES] + ["bad"] * 10}
    )
    sales_step = load_bronze(warehouse, source_dir).steps[2]
    assert (sales_step.status, sales_step.good_rows, sales_step.bad_rows) == (
        "loaded",
        1,
        10,
    )
    assert row_multiset(
        read_rejected_lines(warehouse, SALES).drop("source_file")
    ) == row_multiset([("bad", "field_count")] * 10)
