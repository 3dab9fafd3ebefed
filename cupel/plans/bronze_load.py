"""Ingestion of CSV extracts into the bronze tables."""

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from cupel.plans.loading import LoadReport, RefusedInput, run_load
from cupel.schemas import BRONZE, EXTRACT_NAMES, TEXT, make_schema
from cupel.sources.extracts import find_files, parse_lines, read_lines
from cupel.sources.tables import StagedWrite, Table
from cupel.sources.warehouse import OPERATIONS, Warehouse

MAX_BAD_LINES_PER_FILE = 10

REJECT_SCHEMA = make_schema(source_file=TEXT, line_text=TEXT, reason=TEXT)

# SQLSTATE classes for "no data" and "data exception".
_NO_DATA, _BAD_DATA = "02000", "22000"


def load_bronze(
    warehouse: Warehouse,
    source_dir: str,
    batch: str | None = None,
    max_bad_lines: int = MAX_BAD_LINES_PER_FILE,
) -> LoadReport:
    """Overwrite the six bronze tables with the valid lines of the extracts in `source_dir`.

    A few malformed lines are expected and are quarantined (see `read_rejected_lines`). Raises `LoadFailed` if a
    file has more than `max_bad_lines` of them, which suggests a broken export, or if an extract has no files.
    """
    files = find_files(warehouse.spark, source_dir)

    def stage_table(table_name: str, table: Table) -> StagedWrite:
        if not files[table_name]:
            message = f"the source folder has no file for the extract {EXTRACT_NAMES[table_name]}"
            raise RefusedInput(message, "MISSING_EXTRACT", _NO_DATA)
        lines = parse_lines(
            read_lines(warehouse.spark, files[table_name]), table.schema
        )
        return _split_valid_and_rejected(
            lines, table, _get_reject_table(warehouse, table_name), max_bad_lines
        )

    return run_load(warehouse, BRONZE, stage_table, batch or uuid.uuid4().hex)


def read_rejected_lines(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return the rejected lines of the table's most recently read extract, whether or not its load succeeded."""
    return _get_reject_table(warehouse, table_name).read()


def _get_reject_table(warehouse: Warehouse, table_name: str) -> Table:
    return warehouse.table(OPERATIONS, f"rejected_{table_name}", REJECT_SCHEMA)


def _split_valid_and_rejected(
    lines: DataFrame, table: Table, reject_table: Table, max_bad_lines: int
) -> StagedWrite:
    is_rejected = col("reason").isNotNull()
    reject_only_columns = {
        name: when(is_rejected, col(name)) for name in ("source_file", "line_text")
    }
    staged, staged_rejects = table.draft_sorted_out(
        lines.withColumns(reject_only_columns), is_rejected, reject_table
    )
    reject_table.commit(staged_rejects)
    if staged.rejected > max_bad_lines:
        rejects_per_file = reject_table.read().groupBy("source_file").count()
        worst_file, reject_count = rejects_per_file.orderBy(
            desc("count"), "source_file"
        ).first()
        if reject_count > max_bad_lines:
            staged.discard()
            message = f"{posixpath.basename(worst_file)} has {reject_count} bad lines, and {max_bad_lines} are tolerated"
            raise RefusedInput(
                message, "TOO_MANY_BAD_LINES", _BAD_DATA, staged.rows, staged.rejected
            )
    return staged
