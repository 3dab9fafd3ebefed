"""Group near-duplicate links into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from cupel.operators.components import connected_components
from cupel.operators.joins import shuffle_lookup_join
from cupel.sources.scratch import materialize


def spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a forest that pairs each non-root node with the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[children], nodes[roots[children]]


def with_components(
    df: DataFrame, node_col: str, id_col: str, links_df: DataFrame
) -> DataFrame:
    """Add `root`, which identifies the row's connected component, and `component_id`, its smallest `id_col` value.

    `df` should be materialized. Multiple rows may share a node, and a row with a null node is its own component.
    """
    roots_df = materialize(
        connected_components(links_df, shuffle_lookup_join).select(
            col("node").alias(node_col), "root"
        )
    )
    with_root_df = materialize(
        shuffle_lookup_join(df, roots_df, node_col).withColumn(
            "root", coalesce("root", node_col)
        )
    )
    components_df = with_root_df.groupBy("root").agg(
        F.min(id_col).alias("component_id"), count("*").alias("members")
    )
    labelled_df = shuffle_lookup_join(
        with_root_df,
        materialize(components_df.filter("members > 1").drop("members")),
        "root",
    )
    return labelled_df.withColumn("component_id", coalesce("component_id", id_col))
