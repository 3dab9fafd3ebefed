"""Tests that hierarchical hash sharding distributes rows by weight and moves few rows when the layout changes."""

import re
from dataclasses import replace

import numpy as np
import pytest

from cupel.llm.jobs import document_shards
from cupel.llm.sharding import Shard, assign_shards, assign_slots, build_uniform_layout
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    colliding_columns_preserved,
    read_table_rows,
)
from tests.support import row_multiset, executed_plan

ROWS = 60_000


def get_shard_assignments(spark, layout):
    return (
        assign_shards(spark.range(ROWS), layout, key="id").toArrow()["shard"].to_numpy()
    )


def assert_shards_proportional_to_weights(assignments, layout):
    weights = np.array([shard.weight * shard.is_open for shard in layout])
    expected = ROWS * weights / weights.sum()
    assert (
        abs(np.bincount(assignments, minlength=len(layout)) - expected)
        <= 4.5 * np.sqrt(expected)
    ).all()


def assert_slots_contiguous(rows):
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("count", [1, 4, 17, 23, 24, 25])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, count):
    before, after = (
        get_shard_assignments(spark, build_uniform_layout(num_shards))
        for num_shards in (count, count + 1)
    )
    assert set(after[before != after]) == {count}
    assert_shards_proportional_to_weights(after, build_uniform_layout(count + 1))


def test_increasing_shard_weight_moves_rows_only_into_its_enclosing_subtrees(spark):
    layout = build_uniform_layout(36)
    reweighted_layout = [
        replace(shard, weight=6.0) if shard.number == 13 else shard for shard in layout
    ]
    before = get_shard_assignments(spark, layout)
    after = get_shard_assignments(spark, reweighted_layout)
    assert_shards_proportional_to_weights(after, reweighted_layout)
    assert set(after[before != after] // 12) == {1}
    assert set(after[(before != after) & (before // 12 == 1)] // 4) == {3}
    assert set(after[(before != after) & (before // 4 == 3)]) == {13}


def test_edge_case_rows_are_sharded_by_key_only(odd_documents, no_documents):
    rows = assign_slots(assign_shards(odd_documents, build_uniform_layout(3))).collect()
    assert row_multiset(row[:3] for row in rows) == row_multiset(EDGE_CASE_DOCUMENTS)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_slots_contiguous(rows)
    assert colliding_columns_preserved(rows)
    assert (
        assign_slots(assign_shards(no_documents, build_uniform_layout(3))).collect()
        == []
    )


def test_job_shards_every_document_without_python_udfs(spark, medium_data):
    sharded_df = document_shards(spark, medium_data)
    rows = sharded_df.collect()
    documents = read_table_rows(medium_data, "documents", "doc_id", "text")
    assert row_multiset((row.doc_id, row.size) for row in rows) == row_multiset(
        (doc_id, len(text.encode()) + 8) for doc_id, text in documents
    )
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_slots_contiguous(rows)
    assert not re.search("Python|Arrow|Pandas", executed_plan(sharded_df))


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "r", "a")] * 2, [Shard(0, "r", "a", weight=0)]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        get_shard_assignments(spark, layout)
