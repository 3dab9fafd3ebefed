"""Test reports and data quality checks on a small sample dataset against hand-calculated results.

Customer Bo has two ERP rows, so the join fans out: the star schema contains Bo twice (keys 2 and 3)
and duplicates both of Bo's sales lines.
"""

from datetime import date, datetime

import pytest
from cupel.plans.silver import read_silver
from cupel.quality.jobs import check_sales_consistency, column_profile, profile_domains
from cupel.quality.sales import ACCEPTED_SCHEMA, quarantine_sales, quarantine_tables
from cupel.schemas import (
    ARCHIVE_NAME,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import row_multiset, write_data_folder

MARCH_23 = date(2023, 3, 1)
MARCH_24 = date(2024, 3, 1)
APRIL_24 = date(2024, 4, 1)
NIGHT_1 = date(2024, 12, 30)
NIGHT_2 = date(2024, 12, 31)
DE, US = "Germany", "United States"
LINES_BY_LOAD_TIME = {
    NIGHT_1: ["a,DE", "b,US", "b,US", "c,DE"],
    NIGHT_2: ["a,FR", "b,US", "bad", "c,DE"],
}

SAMPLE_TABLES = {
    CUSTOMERS: [
        (1, "CU1", "Ada", "Lee", "S", "F", date(2020, 1, 1)),
        (1, "CU1", " Ada", "Lee", "s", "F", date(2021, 1, 1)),
        (1, "CU1", "Ada", "Lee", "M", "F", date(2022, 1, 1)),
        (2, "CU2", "Bo", "Kim", "S", None, date(2020, 1, 1)),
        (3, "CU3", "Ida", "Lee", "S", "F", date(2020, 1, 1)),
    ],
    "crm_cust_delta": [(4, "CU4", "Cy", "Ng", "S", "M", date(2024, 1, 1))],
    DEMOGRAPHICS: [
        ("NASCU1", date(1994, 3, 1), "F"),
        ("CU2", date(1980, 1, 1), "M"),
        ("cu2", date(1980, 1, 1), "Male"),
        ("CU3", date(1994, 3, 1), "M"),
    ],
    LOCATIONS: [("CU-1", "DE"), ("CU-2", "US"), ("CU-9", "DE")],
    CATEGORIES: [("AA_BB", "Shelter", "Tents", "No")],
    PRODUCTS: [
        (1, "AA-BB-TENT", "Tent", 30, "M", datetime(2020, 1, 1), None),
        (2, "AA-BB-TENT", "Tent", 40, "M", datetime(2024, 1, 1), None),
        (3, "XX-YY-MUG", "Mug", 2, "R", datetime(2021, 1, 1), None),
    ],
    SALES: [
        ("A", "TENT", 1, 20230301, 20230303, 20230310, 100, 1, 100),
        ("B", "TENT", 1, 20240301, 20240311, 20240305, None, 2, 100),
        ("C", "mug", 2, 20240301, 20240302, 20240310, 5, 1, 5),
        ("C", "MUG", 2, 20240401, None, 20240410, 7, 1, 50),
        ("D", "ROPE", 9, 0, None, None, 8, 1, None),
    ],
    ARCHIVE_NAME: [
        (load_date, "loc_a101", 1, line_number, line)
        for load_date, lines in LINES_BY_LOAD_TIME.items()
        for line_number, line in enumerate(
            ["CID,CNTRY", *lines, "d," + "x" * 51], start=1
        )
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)


def test_profiles_string_numeric_and_timestamp_columns(spark, shop):
    profile_df = column_profile(spark, shop).filter(
        "column_name IN ('cst_firstname', 'sls_sales', 'prd_start_dt')"
    )
    assert row_multiset(profile_df) == row_multiset(
        [
            (CUSTOMERS, "cst_firstname", 5, 0, 4, " Ada", "Ida", 4),
            (SALES, "sls_sales", 5, 1, 4, "5", "100", None),
            (
                PRODUCTS,
                "prd_start_dt",
                3,
                0,
                3,
                "2020-01-01 00:00:00",
                "2024-01-01 00:00:00",
                None,
            ),
        ]
    )


def test_every_sales_row_is_accepted_or_quarantined_across_reruns(
    spark, shop, awkward_data, tmp_path
):
    accepted_table, quarantine_table = quarantine_tables(spark, str(tmp_path))
    for data_dir in (awkward_data, shop):
        silver = read_silver(spark, data_dir)
        quarantine_sales(silver, accepted_table, quarantine_table)
        sales_rows = row_multiset(silver[SALES].select(*ACCEPTED_SCHEMA.names))
        assert (
            row_multiset(accepted_table.read())
            + row_multiset(quarantine_table.read().drop("reasons"))
            == sales_rows
        )
    assert row_multiset(accepted_table.read().select("sls_ord_num")) == row_multiset(
        zip("ABCC")
    )


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (check_sales_consistency, ["sls_sales", "sls_quantity", "sls_price"]),
        (profile_domains, ["layer", "table_name", "column_name", "value"]),
    ],
)
def test_job_output_is_sorted_with_nulls_first(spark, awkward_data, job, order):
    sort_keys = [
        [(row[name] is not None, row[name]) for name in order]
        for row in job(spark, awkward_data).collect()
    ]
    assert len(sort_keys) > 20 and any((False, None) in key for key in sort_keys)
    assert sort_keys == sorted(sort_keys)
