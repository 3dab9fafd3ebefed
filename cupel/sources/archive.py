"""Filter the archive of delivered extracts (one row per line) and restore its deliveries as CSV files."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    lit,
    substring,
    substring_index,
    trim,
    when,
)

from cupel.functions.numbers import integer_divide
from cupel.schemas import BRONZE_SCHEMAS, EXTRACT_NAMES
from cupel.sources.extracts import CHUNK_MARKER, header_line
from cupel.sources.folders import list_names

LINES_PER_CHUNK = 250_000

_CHUNK_PARTITION_COLUMNS = ("delivery_date", "extract_name", "file")


def filter_data_lines(archive_df: DataFrame) -> DataFrame:
    """Return the lines of the six known extracts, excluding headers and blank lines."""
    is_known_extract = col("extract_name").isin(*EXTRACT_NAMES.values())
    return archive_df.filter(
        is_known_extract & (col("line_no") != 1) & (trim("line_text") != "")
    )


def restore_deliveries(
    archive_df: DataFrame, output_dir: str, lines_per_volume: int = LINES_PER_CHUNK
) -> dict[date, str]:
    """Write the archive to `output_dir` as UTF-8 files with headers and CRLF line endings, ready for reloading.

    Returns the source folder of each delivery, oldest first. Each file is written by a single task, so files
    longer than `lines_per_volume` are split into chunks, each with its own header.
    """
    chunk_name = concat_ws(
        CHUNK_MARKER, "file_no", integer_divide(col("line_no"), lines_per_volume)
    )
    lines_df = archive_df.withColumn("file", chunk_name).drop("file_no")
    is_header = col("line_no") == 1
    headerless_df = (
        lines_df.groupBy(*_CHUNK_PARTITION_COLUMNS)
        .agg(bool_or(is_header).alias("has_header"))
        .filter(~col("has_header"))
    )
    headers_df = headerless_df.select(
        *_CHUNK_PARTITION_COLUMNS,
        lit(1).alias("line_no"),
        _expected_header().alias("line_text"),
    )
    (
        lines_df.unionByName(headers_df)
        .repartition(*_CHUNK_PARTITION_COLUMNS)
        .sortWithinPartitions(*_CHUNK_PARTITION_COLUMNS, ~is_header, "line_no")
        .select(*_CHUNK_PARTITION_COLUMNS, "line_text")
        .write.partitionBy(*_CHUNK_PARTITION_COLUMNS)
        .text(output_dir, lineSep="\r\n")
    )
    partition_names = list_names(archive_df.sparkSession, output_dir)
    return {
        date.fromisoformat(name.removeprefix("delivery_date=")): f"{output_dir}/{name}"
        for name in partition_names
    }


def delivery_date_from_path(source_file: Column | str) -> Column:
    """Extract the delivery date from the path of a restored file."""
    return substring(
        substring_index(source_file, "/delivery_date=", -1), 1, len("yyyy-MM-dd")
    ).cast("date")


def _expected_header() -> Column:
    headers = [
        when(col("extract_name") == extract, header_line(BRONZE_SCHEMAS[table]))
        for table, extract in EXTRACT_NAMES.items()
    ]
    return coalesce(*headers)
