"""Tests for the silver layer and star schema business rules, using small inputs with hand-computed results."""

from datetime import date, datetime

import pytest

from cupel.plans.gold import CUSTOMER_DIMENSION, PRODUCT_DIMENSION, StarSchema
from cupel.plans.silver import build_silver_layer
from cupel.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import row_multiset, create_df

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def silver_of(spark):
    """Return a function that builds the silver layer from row dicts. Omitted columns are null, omitted tables empty."""

    def build(tables):
        bronze = {
            name: create_df(
                spark,
                (
                    [row.get(column) for column in schema.names]
                    for row in tables.get(name, [])
                ),
                schema,
            )
            for name, schema in BRONZE_SCHEMAS.items()
        }
        return build_silver_layer(bronze, datetime(2025, 1, 1))

    return build


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def test_customer_deduplication_keeps_latest_record_and_breaks_ties_before_trimming(
    silver_of,
):
    records = rows(
        "cst_id cst_create_date cst_firstname",
        (1, JANUARY, "old"),
        (1, FEBRUARY, "new"),
        (1, None, "undated"),
        (2, None, "only"),
        (3, JANUARY, "a"),
        (3, JANUARY, " z"),
        (None, FEBRUARY, "draft"),
    )
    customers_df = silver_of({CUSTOMERS: records})[CUSTOMERS]
    assert row_multiset(customers_df.select("cst_id", "cst_firstname")) == row_multiset(
        [(1, "new"), (2, "only"), (3, "z")]
    )


def test_product_end_date_is_recomputed_as_day_before_next_version_starts(silver_of):
    versions = rows(
        "prd_id prd_key prd_start_dt prd_end_dt",
        (1, "AA-BB-X", datetime(2011, 7, 1), None),
        (3, "aa-bb-x ", datetime(2012, 7, 1, 9), None),
        (2, "AA-BB-X", datetime(2012, 7, 1, 18), datetime(2000, 1, 1)),
    )
    end_dates_df = silver_of({PRODUCTS: versions})[PRODUCTS].select(
        "prd_id", "prd_end_dt"
    )
    assert row_multiset(end_dates_df) == row_multiset(
        [(1, date(2012, 6, 30)), (3, date(2012, 6, 30)), (2, None)]
    )


def test_customer_dimension_distinguishes_missing_blank_and_multiple_locations(
    silver_of,
):
    tables = {
        CUSTOMERS: rows(
            "cst_id cst_key cst_gndr", (30, "C", None), (20, "B", "M"), (10, "A", None)
        ),
        DEMOGRAPHICS: rows("cid gen", ("NASA", "F"), ("b ", "F")),
        LOCATIONS: rows("cid cntry", ("-B", " "), ("C-", "US"), ("c", "DE")),
    }
    customers_df = StarSchema(silver_of(tables)).keyed(
        CUSTOMER_DIMENSION, ["customer_id", "country", "gender"]
    )
    assert row_multiset(customers_df) == row_multiset(
        [
            (1, 10, None, "Female"),
            (2, 20, "n/a", "Male"),
            (3, 30, "Germany", "n/a"),
            (4, 30, "United States", "n/a"),
        ]
    )


def test_fact_rows_fan_out_on_duplicate_product_number_and_are_kept_when_unmatched(
    silver_of,
):
    tables = {
        PRODUCTS: rows(
            "prd_key prd_start_dt",
            ("BB-BB-X", datetime(2024, 5, 1)),
            ("AA-AA-X", datetime(2024, 6, 1)),
        ),
        CATEGORIES: rows("id cat", ("AA_AA", "Shelter")),
        SALES: rows(
            "sls_ord_num sls_prd_key sls_order_dt",
            ("early", "x", 20200101),
            ("unknown", "Y", 20240701),
        ),
    }
    star = StarSchema(silver_of(tables))
    assert row_multiset(star.keyed(PRODUCT_DIMENSION, ["category"])) == row_multiset(
        [(1, None), (2, "Shelter")]
    )
    fact_keys_df = star.fact_sales().select(
        "order_number", "product_key", "customer_key"
    )
    assert row_multiset(fact_keys_df) == row_multiset(
        [("early", 1, None), ("early", 2, None), ("unknown", None, None)]
    )
    assert row_multiset(star.facts().select("order_number", "copies")) == row_multiset(
        [("early", 2), ("unknown", 1)]
    )


def test_unknown_dimension_column_raises_error(silver_of):
    with pytest.raises(ValueError, match="colour"):
        StarSchema(silver_of({})).facts("colour")
