"""Exact and approximate column profiling, used to decide which cleansing rules and checks are needed."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    length,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, StructType

from cupel.functions.numbers import sum_or_zero
from cupel.functions.text import UNKNOWN
from cupel.operators.shaping import union_by_name
from cupel.operators.sketches import distinct_sketch, merge_group
from cupel.schemas import INT, TEXT, TIMESTAMP, make_schema
from cupel.sources.scratch import create_literal_df

# The frequent-items sketch has an error bound of 3.5 / (map size) of the row count, here under 0.1%.
_MAX_TRACKED_KEYS = 3000


def missing_value_aggregates(schema: StructType) -> list[Column]:
    """Return table-wide aggregates that count nulls (`null_cells`) and `UNKNOWN` placeholders (`na_cells`)."""
    null_counts = [count_if(isnull(name)) for name in schema.names]
    unknown_counts = [
        count_if(col(column.name) == UNKNOWN)
        for column in schema
        if column.dataType == TEXT
    ]
    zero = lit(0).cast("bigint")
    return [
        sum(null_counts, zero).alias("null_cells"),
        sum(unknown_counts, zero).alias("na_cells"),
    ]


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct value of the given string columns, including null, in a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )


def compute_column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts, min, max and maximum string length per table and column."""
    columns_by_type = defaultdict(list)
    for name, df in tables.items():
        for column in df.schema:
            columns_by_type[column.dataType].append((name, column.name))
    return union_by_name(
        _compute_statistics_for_type(tables, columns, data_type)
        for data_type, columns in columns_by_type.items()
    )


def _compute_statistics_for_type(
    tables: Mapping[str, DataFrame],
    columns: Sequence[tuple[str, str]],
    data_type: DataType,
) -> DataFrame:
    """Profile all columns of one data type together. Values keep their type, and only distinct ones are shuffled."""
    value = col("value")
    column_index = col("place")
    value_dfs = [
        tables[table].select(
            lit(index).alias("place"), lit(1).alias("rows"), col(name).alias("value")
        )
        for index, (table, name) in enumerate(columns)
    ]
    # Add a zero-count placeholder row per column so that columns of empty tables still appear in the result.
    placeholder_rows = [(index, 0) for index in range(len(columns))]
    value_dfs.append(
        create_literal_df(
            value_dfs[0].sparkSession,
            placeholder_rows,
            make_schema(place=INT, rows=INT),
        )
    )

    def format_as_string(column: Column) -> Column:
        text = column.cast("string")
        # Drop fractional seconds. date_format is avoided because it would convert through the session time zone.
        return substring_index(text, ".", 1) if data_type == TIMESTAMP else text

    max_length = F.max(length(value)) if data_type == TEXT else lit(None).cast("int")
    counts_df = (
        union_by_name(value_dfs)
        .groupBy(column_index, value)
        .agg(F.sum("rows").alias("rows"))
    )
    statistics_df = counts_df.groupBy(column_index).agg(
        lit([table for table, _ in columns])[column_index].alias("table_name"),
        lit([name for _, name in columns])[column_index].alias("column_name"),
        F.sum("rows").alias("row_count"),
        F.sum(when(value.isNull(), col("rows"))).alias("null_count"),
        count(value).alias("distinct_count"),
        format_as_string(F.min(value)).alias("min_value"),
        format_as_string(F.max(value)).alias("max_value"),
        max_length.alias("max_length"),
    )
    return statistics_df.drop("place")


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count. Only sketches are shuffled."""

    def build_partial_aggregate(name: str) -> Column:
        return struct(
            count(name).alias("filled"), distinct_sketch(name).alias("sketch")
        ).alias(name)

    def merge_partial_aggregates(name: str) -> Column:
        non_null_count = sum_or_zero(f"{name}.filled")
        estimate = hll_sketch_estimate(hll_union_agg(f"{name}.sketch"))
        return struct(
            lit(name).alias("column_name"),
            non_null_count.alias("filled_count"),
            least(estimate, non_null_count).alias("distinct_estimate"),
        )

    partial_df = df.groupBy(merge_group()).agg(
        *map(build_partial_aggregate, df.columns)
    )
    return partial_df.agg(
        array(*map(merge_partial_aggregates, df.columns)).alias("columns")
    ).select(inline("columns"))


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], min_share: float
) -> DataFrame:
    """For each named key, return the non-null values estimated to occur in at least `min_share` of all rows.

    Scans the input once and shuffles only sketches. The estimation error is under 0.1% of the row count.
    """
    sketches = [
        call_function(
            "approx_top_k_accumulate", key.cast("string"), lit(_MAX_TRACKED_KEYS)
        ).alias(name)
        for name, key in keys.items()
    ]
    partial_df = df.groupBy(merge_group()).agg(count("*").alias("_rows"), *sketches)
    merged_df = (
        partial_df.unpivot("_rows", list(keys), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("_rows"),
            call_function("approx_top_k_combine", "sketch").alias("sketch"),
        )
    )
    # At most 1 / min_share values can reach the threshold, and null may take one extra slot.
    top_k = min(int(1 / min_share) + 1, _MAX_TRACKED_KEYS)
    return (
        merged_df.select(
            "*", inline(call_function("approx_top_k_estimate", "sketch", lit(top_k)))
        )
        .filter(col("item").isNotNull() & (col("count") >= col("_rows") * min_share))
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("estimated_rows"),
        )
    )
