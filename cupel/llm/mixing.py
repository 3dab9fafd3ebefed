"""Mix sources to target weights, interleaved so that every window of the training order has the target proportions.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and split into fixed-size
token blocks. The training order has one slot per block. Slot `i` maps to the golden-ratio point `i / φ` modulo 1,
which falls in one source's interval of the cumulative weights. This is a low-discrepancy sequence, so any contiguous
range of slots gives each source its share to within a few blocks. A source's n-th slot gets its n-th shuffled block.

The points lie on a lattice with one position (`place`) per slot. Each position is visited exactly once, so each
source gets exactly as many slots as it has blocks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)

from cupel.llm.columns import null_safe_key, row_key, unpack_row, pack_row
from cupel.operators.joins import lookup_join
from cupel.operators.ordering import add_row_number, add_running_total
from cupel.session import get_shuffle_partitions
from cupel.sources.scratch import materialize

# Bin size, in lattice positions, used to run the range join between points and sources as an equi-join.
_CELL_PLACES = 4096
# A prime larger than any block count, so that modular multiplication by it permutes the blocks.
_BLOCK_STRIDE = 1_000_000_000_000_000_003


@dataclass(frozen=True)
class MixPlan:
    """The token allocation and training order of a mix. Tokens are words delimited by ASCII whitespace.

    `documents` has one row per input row: `doc_id`, `row_key`, `source`, `size`, the source's `source_size` and
    `target`, and `taken`, the number of the document's tokens in the schedule, including repeats.

    `schedule` has one row per document segment in a block: the block's `slot` in the training order, the
    segment's `offset` in the block, `doc_id`, `row_key`, `source`, `epoch`, `first_token` and `n_tokens`.
    """

    documents: DataFrame
    schedule: DataFrame


def plan_mix(
    documents: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Schedule `total_share` times the corpus's token count, allocated across `source` values by `weight`.

    `weight` is an expression over `source` and `source_rank`, the zero-based rank of the source in code point order.
    Null is a regular source and ranks last. Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources by weight. Each source contributes its target, rounded to a whole
    token, and has at most one partial block.

    Null and negative weights are treated as 0. Null and blank texts have size 0 and are never sampled. Every row is
    a separate document, even with a duplicate or null id. The mix is deterministic for the same rows and `seed`.
    """
    if total_share < 0 or max_epochs < 1 or block_tokens < 1:
        raise ValueError(
            "total_share can't be negative, and max_epochs and block_tokens must be positive"
        )
    offsets_df = _assign_token_offsets(documents, seed)
    sources_df = _compute_source_quotas(
        offsets_df, weight, total_share, max_epochs, block_tokens
    )
    with_quotas_df = lookup_join(offsets_df, sources_df.drop("source"), "source_key")
    segments_df = _split_into_blocks(with_quotas_df, block_tokens).join(
        _assign_slots(sources_df, seed), ["source_rank", "block"]
    )

    token_counts_df = segments_df.groupBy("start").agg(F.sum("n_tokens").alias("taken"))
    non_empty_df = with_quotas_df.filter("size > 0").join(
        token_counts_df, "start", "left"
    )
    empty_df = with_quotas_df.filter("size = 0")
    allocations_df = non_empty_df.unionByName(
        empty_df, allowMissingColumns=True
    ).fillna({"taken": 0})
    return MixPlan(
        allocations_df.select(
            "doc_id", "row_key", "source", "size", "source_size", "target", "taken"
        ),
        segments_df.select(
            "slot",
            "offset",
            "doc_id",
            "row_key",
            "source",
            "epoch",
            "first_token",
            "n_tokens",
        ),
    )


def apply_mix(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the documents sampled by `mix`, one row per epoch. Partially sampled texts are truncated."""
    distinct_df = documents.select(row_key(documents), pack_row()).dropDuplicates(
        ["row_key"]
    )
    sampled_df = distinct_df.join(mix.documents.filter("taken > 0"), "row_key")
    epochs_df = sampled_df.withColumn(
        "due", explode(sequence("taken", lit(1), -col("size")))
    )
    words = regexp_extract_all("row.text", lit(r"\G\s*+\S+"), 0)
    truncated_text = array_join(F.slice(words, 1, col("due").cast("int")), "")
    return unpack_row(
        epochs_df,
        text=when(col("due") < col("size"), truncated_text).otherwise(col("row.text")),
    )


def golden_ratio_stride(modulus: int) -> int:
    """Return the stride near `modulus` / φ that is coprime to `modulus` and has the lowest discrepancy bound.

    The discrepancy is bounded by the sum of the terms of the continued fraction of stride / modulus.
    """

    def discrepancy_bound(stride: int) -> int:
        dividend, total = modulus, 0
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = (math.isqrt(5 * modulus**2) - modulus) // 2
    radius = min(max(modulus // 50, 8), 500)
    candidates = [
        stride
        for stride in range(max(ideal - radius, 1), ideal + radius + 1)
        if math.gcd(stride, modulus) == 1
    ]
    return min(
        candidates, key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal))
    )


def _assign_token_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Compute each document's `size` and global token offset (`start`), ordered by source and shuffled within it."""
    size = regexp_count(coalesce("text", lit("")), lit(r"\S+")).cast("long")
    sized_df = materialize(
        documents.select("doc_id", row_key(documents), "source", size.alias("size"))
    )
    cumulative_df = add_running_total(
        sized_df,
        [],
        ["source", xxhash64("doc_id", "size", lit(seed)), "row_key"],
        "size",
    )
    start = (col("running") - col("size")).alias("start")
    return materialize(
        cumulative_df.select(
            *sized_df.columns, null_safe_key("source").alias("source_key"), start
        )
    )


def _compute_source_quotas(
    offsets_df: DataFrame,
    weight: Column,
    total_share: float,
    max_epochs: int,
    block_tokens: int,
) -> DataFrame:
    """Compute each source's `target`, rounded token `quota`, number of `blocks` and lattice offset (`first_place`)."""
    totals_df = offsets_df.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("source_start")
    )
    ranked_df = add_row_number(
        totals_df, [isnull("source"), "source"], "source_rank", start=0
    )
    # Decimal sums don't depend on aggregation order, which keeps reruns bit-for-bit reproducible.
    weighted_df = ranked_df.withColumn(
        "weight", greatest(weight, lit(0)).cast("decimal(28, 12)")
    )
    weighted_df = weighted_df.withColumn("most", col("source_size") * max_epochs)
    tokens_per_weight = _solve_tokens_per_weight(weighted_df, total_share)
    quotas_df = (
        weighted_df.withColumn(
            "target",
            least(
                col("most").cast("double"),
                col("weight").cast("double") * tokens_per_weight,
            ),
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(quota + {block_tokens - 1}) div {block_tokens}"))
    )
    cumulative_df = add_running_total(quotas_df, [], ["source_rank"], "blocks")
    return materialize(
        cumulative_df.select(
            *quotas_df.columns, (col("running") - col("blocks")).alias("first_place")
        )
    )


def _solve_tokens_per_weight(sources_df: DataFrame, total_share: float) -> float:
    """Solve for tokens per unit weight by water-filling, redistributing capped sources' excess to uncapped ones."""
    estimate = 0.0
    while True:
        is_capped = (col("weight") > 0) & (
            col("most") <= col("weight").cast("double") * estimate
        )
        aggregates = (
            F.sum("source_size"),
            F.sum(when(is_capped, col("most"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            *aggregates
        ).first()
        next_estimate = (
            (total_share * total_tokens - (capped_tokens or 0)) / float(uncapped_weight)
            if uncapped_weight
            else estimate
        )
        if next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _assign_slots(sources_df: DataFrame, seed: int) -> DataFrame:
    """Map each `slot` in the training order to a `source_rank` and a `block` of that source."""
    spark = sources_df.sparkSession
    num_slots = sources_df.agg(F.sum("blocks")).first()[0] or 0
    slots_df = spark.range(0, num_slots, 1, get_shuffle_partitions(spark)).toDF("slot")
    points_df = slots_df.withColumn(
        "place",
        _affine_mod(
            "slot", golden_ratio_stride(num_slots), seed, lit(max(num_slots, 1))
        ),
    )
    points_df = points_df.withColumn("cell", expr(f"place div {_CELL_PLACES}"))
    bins = expr(
        f"sequence(first_place div {_CELL_PLACES}, (first_place + blocks - 1) div {_CELL_PLACES})"
    )
    ranges_df = sources_df.filter("blocks > 0").select(
        "source_rank", "first_place", "blocks", explode(bins).alias("cell")
    )
    candidates_df = lookup_join(points_df, materialize(ranges_df), "cell", "inner")
    assigned_df = candidates_df.filter(
        "place >= first_place AND place < first_place + blocks"
    ).drop("cell", "place")
    numbered_df = add_row_number(
        assigned_df, ["source_rank", "slot"], "number", start=0
    )
    ranked_df = numbered_df.withColumn("rank", col("number") - col("first_place"))
    block = _affine_mod(
        "rank", _BLOCK_STRIDE, xxhash64("source_rank", lit(seed)), col("blocks")
    )
    return ranked_df.select("slot", "source_rank", block.alias("block"))


def _split_into_blocks(with_quotas_df: DataFrame, block_tokens: int) -> DataFrame:
    """Split documents at block boundaries, returning one row per segment in each `block` of a source."""
    within_quota_df = with_quotas_df.withColumn(
        "at", col("start") - col("source_start")
    ).filter("size > 0 AND `at` < quota")
    epoch_offsets = posexplode(sequence("at", col("quota") - 1, "source_size")).alias(
        "epoch", "begin"
    )
    spans_df = within_quota_df.select("*", epoch_offsets).withColumn(
        "end", least(col("begin") + col("size"), "quota")
    )
    blocks = expr(
        f"sequence(`begin` div {block_tokens}, (`end` - 1) div {block_tokens})"
    )
    block_start = col("block") * block_tokens
    segment_start = greatest("begin", block_start)
    segment_end = least("end", block_start + block_tokens)
    return spans_df.withColumn("block", explode(blocks)).withColumns(
        {
            "offset": segment_start - block_start,
            "first_token": segment_start - col("begin"),
            "n_tokens": segment_end - segment_start,
        }
    )


def _affine_mod(
    column: str, factor: int, shift: Column | int, modulus: Column
) -> Column:
    return pmod(col(column).cast("decimal(38, 0)") * factor + shift, modulus).cast(
        "long"
    )
