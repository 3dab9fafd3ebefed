"""A warehouse with three layers of tables under one root folder, optionally registered in the catalog."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cupel.operators.shaping import prepend_labels, union_by_name
from cupel.schemas import (
    BRONZE,
    GOLD,
    GOLD_SCHEMAS,
    LAYERS,
    MAX_TEXT_LENGTH,
    SCHEMAS,
    STORED_PREFIX,
    TABLES,
    WIDE_SALES,
)
from cupel.session import run_concurrently
from cupel.sources import catalog
from cupel.sources.folders import CommitLog, OwnFolder, qualify_path, list_names
from cupel.sources.inputs import Layer, LazyLayer, table_path
from cupel.sources.scratch import new_scratch_path
from cupel.sources.tables import Table

# Audit records, rejected lines and check results are stored alongside the layers but not registered in the catalog.
OPERATIONS = "operations"


class Warehouse:
    """The bronze, silver and gold layers under `root`.

    All warehouse state is persisted, so a new process can resume where an earlier one stopped by calling
    `set_up` on the same root. With a `catalog_prefix`, which may be empty, the layers are also registered as
    the databases `<prefix>bronze`, `<prefix>silver` and `<prefix>gold`, so analysts can query them with SQL.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        if not re.fullmatch(r"\w*", catalog_prefix or "", re.ASCII):
            raise ValueError(
                f"a catalog prefix has only letters, digits and underscores, unlike {catalog_prefix!r}"
            )
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.is_in_catalog = catalog_prefix is not None
        self._catalog_prefix = catalog_prefix
        self._installations = CommitLog(spark, f"{self.root}/installations")
        self._folder: str | None = None
        self._star_journal: CommitLog | None = None
        self._tables: dict[tuple[str, str], Table] = {}

    @property
    def folder(self) -> str:
        """The folder of the current installation."""
        if self._folder is None:
            raise RuntimeError("call set_up before using a warehouse")
        return self._folder

    def set_up(self, reset: bool = False) -> "Warehouse":
        """Create the layers and their twelve empty tables, or open the existing ones.

        With `reset`, all existing tables and views are dropped and replaced by an empty installation. The old
        installation is deleted if this run created it; otherwise it is reported by `unused_folders`.
        """
        installation = self._installations.latest().get("folder")
        if not reset and self._folder == f"{self.root}/{installation}":
            return self
        old_installation = None
        if reset or installation is None:
            old_installation = installation
            installation = OwnFolder(self.spark, self.root, "data").name
            self._installations.record({"folder": installation})
        self._folder = f"{self.root}/{installation}"
        self._star_journal = CommitLog(self.spark, f"{self._folder}/star_commits")
        self._tables.clear()
        if self.is_in_catalog:
            self._enter_in_catalog(reset)
        if old_installation:
            OwnFolder.release(old_installation)
        return self

    def table(self, layer: str, name: str, schema: StructType | None = None) -> Table:
        """Return a table from a layer or from `OPERATIONS`. Only `OPERATIONS` tables require a `schema`."""
        if (layer, name) not in self._tables:
            self._tables[layer, name] = Table(
                self.spark,
                f"{self.folder}/{layer}/{name}",
                schema or (GOLD_SCHEMAS if layer == GOLD else SCHEMAS[layer])[name],
                on_change=partial(self._point_catalog_at, layer, name),
                max_text=MAX_TEXT_LENGTH if layer in SCHEMAS else None,
                shared_journal=(
                    self._star_journal if name.startswith(STORED_PREFIX) else None
                ),
                compression="zstd" if name == WIDE_SALES else None,
            )
        return self._tables[layer, name]

    def layer(self, layer: str) -> Layer:
        """Return the six bronze or silver tables, each read lazily as a snapshot on first access."""
        return LazyLayer(lambda name: self.table(layer, name).read())

    def attach_bronze(self, data_dir: str) -> None:
        """Use the raw tables in `data_dir` as the bronze layer without copying them."""
        for name in TABLES:
            self.table(BRONZE, name).attach(table_path(data_dir, name))

    def append(self, layer: str, tables: Layer) -> None:
        """Append each DataFrame in `tables` to the layer's table of the same name."""
        run_concurrently(
            self.spark,
            lambda name: self.table(layer, name).append(tables[name]),
            tables,
        )

    def redefine(self, layer: str, name: str) -> Table:
        """Drop a declared table and recreate it empty with the current schema."""
        if self.is_in_catalog:
            catalog.drop(self.spark, self.qualified(layer, name))
        table = self.table(layer, name)
        table.clear()
        return table

    def row_counts(self, layer: str) -> dict[str, int]:
        """Return the current row count of each table in the bronze or silver layer."""
        counts = (
            prepend_labels(
                self.table(layer, name).read().groupBy().count(), table_name=name
            )
            for name in TABLES
        )
        return dict(union_by_name(counts).collect())

    def databases(self) -> dict[str, str]:
        """Map each layer to its database name in the catalog."""
        if not self.is_in_catalog:
            raise RuntimeError(
                "a warehouse without a catalog prefix is not in the catalog"
            )
        return {layer: self._catalog_prefix + layer for layer in LAYERS}

    def qualified(self, layer: str, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.databases()[layer]}.{name}"

    def unused_folders(self) -> list[str]:
        """List the folders of overwritten data and dropped installations. Safe to delete while no load is running."""
        names = [
            name
            for name in list_names(self.spark, self.root)
            if name.startswith("data-")
        ]
        old_installations = [
            folder for name in names if (folder := f"{self.root}/{name}") != self.folder
        ]
        return old_installations + [
            folder
            for table in self._stored_tables()
            for folder in table.unused_folders()
        ]

    def free_unused(self) -> list[str]:
        """Delete the unreferenced data folders written by this run and return their paths. Must not run during a load.

        No table references them, so an interruption is harmless. Folders from earlier runs stay in `unused_folders`.
        """
        return [
            folder for table in self._stored_tables() for folder in table.free_unused()
        ]

    def _stored_tables(self) -> Iterator[Table]:
        for layer in LAYERS:
            yield from (
                self.table(layer, name) for name in SCHEMAS.get(layer, GOLD_SCHEMAS)
            )
        for name in list_names(self.spark, f"{self.folder}/{OPERATIONS}"):
            yield Table(self.spark, f"{self.folder}/{OPERATIONS}/{name}", StructType())

    def _enter_in_catalog(self, reset: bool) -> None:
        for layer, database in self.databases().items():
            catalog.create_database(
                self.spark, database, f"{self.root}/catalog/{layer}"
            )
            if reset:
                for name in catalog.list_tables(self.spark, database):
                    catalog.drop(self.spark, f"{database}.`{name}`")
            for name in (
                list_names(self.spark, f"{self.folder}/{GOLD}")
                if layer == GOLD
                else TABLES
            ):
                self._point_catalog_at(layer, name)

    def _point_catalog_at(self, layer: str, name: str) -> None:
        if self.is_in_catalog and layer in LAYERS:
            catalog.register_table(self.qualified(layer, name), self.table(layer, name))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that lives as long as the Spark application."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse")).set_up()


@contextmanager
def registered_scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a scratch warehouse that is registered in the catalog under a random prefix until the context exits.

    DataFrames created from its tables and views stay readable afterwards.
    """
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex}_"
    )
    try:
        yield warehouse.set_up()
    finally:
        for database in warehouse.databases().values():
            spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
