"""Connected components of a graph of IDs, in a number of iterations logarithmic in the longest path.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020): each node merges into the neighbour with the smallest hash, roughly halving the graph per iteration.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from cupel.operators.joins import lookup_join
from cupel.sources.scratch import IterationCheckpointer, materialize

LookupFn = Callable[..., DataFrame]


def connected_components(
    edges: DataFrame, join_fn: LookupFn = lookup_join
) -> DataFrame:
    """Return each non-isolated `node` with its component's smallest node (`root`) and `size`.

    `edges` has two columns of non-null IDs. Edge direction and duplicates are ignored. `join_fn` is `lookup_join`,
    or `shuffle_lookup_join` for a graph that is expected to be large.
    """
    edge_checkpointer = IterationCheckpointer()
    merge_maps = []
    edges = edge_checkpointer.store(_normalize_edges(edges.toDF("a", "b")))
    while not merge_maps or not edges.isEmpty():
        merge_maps.append(_choose_merge_targets(edges, seed=len(merge_maps)))
        contracted = _relabel_nodes(
            join_fn,
            _relabel_nodes(join_fn, edges, "a", merge_maps[-1]),
            "b",
            merge_maps[-1],
            keys_like=edges,
        )
        edges = edge_checkpointer.store(_normalize_edges(contracted))

    # Compose the mappings in reverse, so each join is only as large as the graph at that iteration.
    labels = merge_maps.pop()
    label_checkpointer = IterationCheckpointer()
    for merge_map in reversed(merge_maps):
        labels = label_checkpointer.store(
            _relabel_nodes(join_fn, merge_map, "target", labels)
        )
    components = labels.groupBy("target").agg(
        F.min("node").alias("root"), count("*").alias("size")
    )
    return join_fn(labels, materialize(components), "target").drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints and deduplicate."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its merge `target`: itself or a neighbour, whichever has the smallest hash."""
    ranked_a, ranked_b = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(ranked_a, ranked_b).alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("offer.id", "offer.rank").alias("target"))
    )


def _relabel_nodes(
    join_fn: LookupFn,
    df: DataFrame,
    column: str,
    merge_map: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace the node IDs in `column` with their merge targets."""
    mapping = merge_map.select(
        col("node").alias(column), col("target").alias("_merged_into")
    )
    joined = join_fn(df, mapping, column, keys_like=keys_like)
    return joined.withColumn(column, coalesce("_merged_into", column)).select(
        *df.columns
    )
