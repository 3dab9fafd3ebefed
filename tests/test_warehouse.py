"""Tests for setting up, reopening and resetting a warehouse, and for its gold views."""

import re
from datetime import date
from pathlib import Path

import pytest
from cupel.plans.jobs import warehouse_init
from cupel.plans.views import publish_views
from cupel.schemas import (
    BRONZE,
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    GOLD,
    LOCATIONS,
    SALES,
    SCHEMAS,
)
from cupel.sources.catalog import list_tables
from cupel.sources.inputs import read_bronze
from cupel.sources.warehouse import Warehouse
from tests.support import LARGE_TABLE_CONF, row_multiset, create_df, write_data_folder

LOCATION_ROWS = [("CU-1", "DE")]
SKEWED_ROWS = 20_000
TINY_PARTITIONS_CONF = {
    **LARGE_TABLE_CONF,
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def append_locations(warehouse):
    warehouse.append(
        BRONZE,
        {
            LOCATIONS: create_df(
                warehouse.spark, LOCATION_ROWS, BRONZE_SCHEMAS[LOCATIONS]
            )
        },
    )


def test_reset_creates_empty_tables_with_declared_schemas(spark, small_data):
    assert row_multiset(warehouse_init(spark, small_data)) == row_multiset(
        (layer, name, column.name, ordinal, column.dataType.simpleString(), True, 0)
        for layer, schemas in SCHEMAS.items()
        for name, schema in schemas.items()
        for ordinal, column in enumerate(schema, start=1)
    )


def test_repeated_setup_preserves_data_unless_reset(spark, tmp_path):
    append_locations(Warehouse(spark, str(tmp_path)).set_up())
    assert row_multiset(
        Warehouse(spark, str(tmp_path)).set_up().layer(BRONZE)[LOCATIONS]
    ) == row_multiset(LOCATION_ROWS)
    assert set(
        Warehouse(spark, str(tmp_path)).set_up(reset=True).row_counts(BRONZE).values()
    ) == {0}


def test_reset_deletes_only_files_from_current_run(spark, tmp_path, start_new_run):
    (tmp_path / "notes.txt").write_text("not the warehouse's")
    previous_warehouse = Warehouse(spark, str(tmp_path)).set_up()
    append_locations(previous_warehouse)
    start_new_run()
    current_warehouse = Warehouse(spark, str(tmp_path)).set_up(reset=True)
    append_locations(current_warehouse)
    current_folder = Path(current_warehouse.folder.removeprefix("file:"))
    external_folder = write_data_folder(
        tmp_path / "inputs", **{LOCATIONS: LOCATION_ROWS}
    )
    current_warehouse.attach_bronze(external_folder)
    reset_warehouse = Warehouse(spark, str(tmp_path)).set_up(reset=True)
    assert not current_folder.exists()
    assert reset_warehouse.unused_folders() == [previous_warehouse.folder]
    assert row_multiset(read_bronze(spark, external_folder)[LOCATIONS]) == row_multiset(
        LOCATION_ROWS
    )
    assert (tmp_path / "notes.txt").exists()


def test_catalog_reflects_appends_and_resets(spark, warehouse):
    table_name = warehouse.qualified(BRONZE, LOCATIONS)
    publish_views(warehouse)
    for append_count in (1, 2, 3):
        append_locations(warehouse)
        assert row_multiset(spark.table(table_name)) == row_multiset(
            LOCATION_ROWS * append_count
        )
    warehouse.set_up(reset=True)
    assert spark.table(table_name).count() == 0
    assert list_tables(spark, warehouse.databases()[GOLD]) == []


def test_catalog_prefix_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="catalog prefix"):
        Warehouse(spark, str(tmp_path), "x; DROP DATABASE y")


@pytest.fixture
def skewed_data(tmp_path):
    """Write skewed inputs: a third of customers have a null customer number and a third of sales share one customer."""
    customer_numbers = list(enumerate(f"CU{index}" for index in range(SKEWED_ROWS)))
    tables = {
        CUSTOMERS: [
            (index, number if index % 3 else None, *[None] * 5)
            for index, number in customer_numbers
        ],
        DEMOGRAPHICS: [(number, None, "F") for _, number in customer_numbers],
        LOCATIONS: [(number, "DE") for _, number in customer_numbers],
        SALES: [
            (f"SO{index}", f"P{index}", index if index % 3 else 1, *[None] * 6)
            for index, _ in customer_numbers
        ],
    }
    return write_data_folder(tmp_path, **tables)
