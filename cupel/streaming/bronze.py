"""Route incoming extract lines to typed bronze tables or to a quarantine table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cupel.operators.shaping import prepend_labels, merge_by_key
from cupel.schemas import BIGINT, BRONZE_SCHEMAS, DATE, EXTRACT_NAMES, TEXT, make_schema
from cupel.session import run_concurrently
from cupel.sources.archive import filter_data_lines
from cupel.sources.extracts import parse_valid_lines, validate_lines
from cupel.sources.tables import Table
from cupel.streaming.sinks import append_batch

QUARANTINE = "quarantine"

# Sink table schemas: one per bronze table, plus a shared quarantine table for invalid lines.
ROUTED_SCHEMAS = {
    **{
        name: StructType([*make_schema(delivery_date=DATE), *schema])
        for name, schema in BRONZE_SCHEMAS.items()
    },
    QUARANTINE: make_schema(
        delivery_date=DATE,
        extract_name=TEXT,
        file_no=BIGINT,
        line_text=TEXT,
        reason=TEXT,
    ),
}


def route_lines(lines_df: DataFrame, tables: Mapping[str, Table]) -> DataStreamWriter:
    """Append valid lines from a stream of archive rows to their bronze tables, and quarantine invalid ones."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda name: append_batch(
                tables[name], _parse_table_rows(name, batch_df), batch_id
            ),
            tables,
        )

    return filter_data_lines(lines_df).writeStream.foreachBatch(write_batch)


def summarize_routing(tables: Mapping[str, Table]) -> DataFrame:
    """Count the stored valid lines, invalid lines and null fields in valid lines, per delivery and extract."""
    keys = ["delivery_date", "extract_name"]
    counts = [
        tables[QUARANTINE].read().groupBy(*keys).agg(count("*").alias("bad_lines"))
    ]
    for name, extract in EXTRACT_NAMES.items():
        null_fields = sum(
            count_if(isnull(column)) for column in BRONZE_SCHEMAS[name].names
        )
        valid_df = prepend_labels(tables[name].read(), extract_name=extract)
        counts.append(
            valid_df.groupBy(*keys).agg(
                count("*").alias("good_lines"), null_fields.alias("null_fields")
            )
        )
    return (
        merge_by_key(counts, keys)
        .fillna(0)
        .select(*keys, "good_lines", "bad_lines", "null_fields")
    )


def _parse_table_rows(table_name: str, lines_df: DataFrame) -> DataFrame:
    if table_name == QUARANTINE:
        return validate_lines(lines_df).filter(col("reason").isNotNull())
    extract_df = lines_df.filter(col("extract_name") == EXTRACT_NAMES[table_name])
    return parse_valid_lines(extract_df, BRONZE_SCHEMAS[table_name])
