"""Check that batch merges are idempotent, recover from failures and rewrite only the affected data."""

from datetime import date

import pytest
from cupel.incremental.keys import KEY_MAP_SCHEMA, extend_key_map
from cupel.sources.tables import Table
from tests.support import row_multiset, create_df


def test_surrogate_keys_are_stable_across_batches(spark):
    key_map = Table.in_scratch(spark, "keys", KEY_MAP_SCHEMA)
    batches = [[30, 10, 10, None], [20, 30, 5], [20, 30, 5], [1]]
    added_counts = [
        extend_key_map(key_map, create_df(spark, zip(ids), "cst_id bigint"), batch_id)
        for batch_id, ids in enumerate(batches, 1)
    ]
    assert added_counts == [2, 2, 0, 1]
    assert row_multiset(key_map.read()) == row_multiset(
        [(10, 1, 1), (30, 2, 1), (5, 3, 2), (20, 4, 2), (1, 5, 4)]
    )
