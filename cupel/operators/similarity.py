"""Fuzzy string matching without an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from cupel.operators.shaping import repartition_for_fanout


def find_similar_text_pairs(
    df: DataFrame, column: str, exact_prefix: int = 0
) -> DataFrame:
    """Return pairs `text_a` < `text_b` that match after deleting at most one character from each, past the prefix.

    This includes all pairs one insertion, deletion, substitution or adjacent transposition apart. Deletion
    variants act as blocking keys, and the alphabet size and string length bound the size of each block.
    """
    texts = repartition_for_fanout(
        df.select(col(column).alias("text")).distinct(), "text"
    )
    # The position past the end yields the original string. Only one deletion is generated per run of equal characters.
    position = explode(sequence(lit(exact_prefix + 1), length("text") + 1))
    deleted_char = substring("text", "place", 1)
    next_char = substring("text", col("place") + 1, 1)
    variants = (
        texts.withColumn("place", position)
        .filter((deleted_char == "") | (deleted_char != next_char))
        .select(xxhash64(overlay("text", lit(""), "place", 1)).alias("form"), "text")
    )
    variant_window = Window.partitionBy("form")
    shared_variants = variants.withColumn(
        "holders", count("*").over(variant_window)
    ).filter(col("holders") > 1)
    candidates = shared_variants.withColumn(
        "others", collect_list("text").over(variant_window)
    )
    pairs = candidates.select(
        col("text").alias("text_a"), explode("others").alias("text_b")
    )
    return pairs.filter(col("text_a") < col("text_b")).distinct()
