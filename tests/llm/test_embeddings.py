"""Tests for the collision-counting similarity search against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from cupel.llm.embeddings import Calibration, find_near_duplicate_vectors
from cupel.llm.jobs import embedding_groups
from tests.llm.corpus import (
    reference_connected_components,
    min_id_in_group,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import row_multiset, create_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_job_groups_match_brute_force(spark, small_data):
    ids, vectors = zip(
        *read_table_rows(small_data, "embeddings", "vec_id", "embedding"), strict=True
    )
    adjacency = reference_adjacency_matrix(np.array(vectors))
    group_ids = [
        min_id_in_group(ids, group)
        for group in reference_connected_components(
            len(ids), lambda a, b: adjacency[a, b]
        )
    ]
    expected = zip(ids, adjacency.sum(axis=1).tolist(), group_ids, strict=True)
    assert row_multiset(embedding_groups(spark, small_data)) == row_multiset(
        (*row, row[0] == row[2]) for row in expected
    )


def test_finds_pairs_just_above_threshold_without_duplicates_or_false_positives(spark):
    rng = np.random.default_rng(0)
    bases = np.linalg.qr(rng.normal(size=(600, 48, 2))).Q
    angles = np.arccos(np.resize([0.901, 0.899], 600))[:, None]
    neighbors = np.cos(angles) * bases[..., 0] + np.sin(angles) * bases[..., 1]
    dense_cluster = rng.normal(size=48) + rng.normal(size=(400, 48)) * 0.1
    vectors = np.vstack(
        [bases[..., 0], neighbors * 3, dense_cluster, dense_cluster[[0] * 100]]
    )
    result_df = find_near_duplicate_vectors(
        create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), cell_rows=64
    ).orderBy("vec_id")
    counts = np.array([row.n_links for row in result_df.collect()])
    true_counts = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (counts <= true_counts).all()
    assert counts[:1200].sum() >= 0.99 * true_counts[:1200].sum() > 0
    assert (counts[1200:] == 499).all()


def test_invalid_vectors_never_match_and_null_or_duplicate_ids_match_normally(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(20 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (2, [1e-300, -0.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [
        (4, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0]),
        (5, [0.5] * 5000),
        (6, [0.25] * 5000),
    ]
    assert row_multiset(
        find_near_duplicate_vectors(
            with_colliding_columns(create_df(spark, rows, VECTOR_SCHEMA))
        )
    ) == row_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in (3, 4, None, *range(20, 32))),
            *[(1, 3, 1, True)] * 2,
            (None, 3, 1, False),
            (2, 3, 1, False),
            (5, 1, 5, True),
            (6, 1, 5, False),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )


def test_higher_recall_requires_fewer_collisions_and_more_rounds():
    low_recall, high_recall = (
        Calibration.for_recall(0.9, recall, 48, 1000, 0) for recall in (0.9, 0.9999)
    )
    assert (
        high_recall.min_collisions < low_recall.min_collisions
        and high_recall.deals > low_recall.deals
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        Calibration.for_recall(0.9, 1, 48, 1000, 0)
