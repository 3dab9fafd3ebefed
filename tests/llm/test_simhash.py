"""Tests for SimHash fingerprints and near-duplicate groups against naive bit counting and all-pairs comparison."""

import random
import re

import pytest

from cupel.llm.jobs import simhash_groups
from cupel.llm.links import with_components
from cupel.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_links,
    find_near_duplicate_groups,
)
from cupel.session import override_settings
from cupel.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    colliding_columns_preserved,
    reference_connected_components,
    reference_simhash,
    min_id_in_group,
    read_table_rows,
)
from tests.support import LARGE_TABLE_CONF, row_multiset, executed_plan, create_df


def reference_near_duplicate_groups(fingerprints, max_distance=3):
    def is_within_hamming_distance(a, b):
        return (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance

    return reference_connected_components(len(fingerprints), is_within_hamming_distance)


def reference_simhash_rows(documents):
    ids = [row[0] for row in documents]
    fingerprints = [reference_simhash(row[1]) for row in documents]
    return list(
        zip(
            ids,
            fingerprints,
            (
                min_id_in_group(ids, group)
                for group in reference_near_duplicate_groups(fingerprints)
            ),
            strict=True,
        )
    )


def test_job_groups_match_brute_force(spark, small_data):
    expected = reference_simhash_rows(
        read_table_rows(small_data, "documents", "doc_id", "text")
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert row_multiset(simhash_groups(spark, small_data)) == row_multiset(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )


def test_edge_case_groups_match_brute_force(spark, odd_documents):
    with override_settings(spark, LARGE_TABLE_CONF):
        rows = find_near_duplicate_groups(odd_documents).collect()
    assert row_multiset(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in rows
    ) == row_multiset(reference_simhash_rows(EDGE_CASE_DOCUMENTS))


def test_dedup_keeps_exactly_one_row_per_group(odd_documents):
    rows = drop_near_duplicates(odd_documents).collect()
    ids, fingerprints, _ = zip(
        *reference_simhash_rows(EDGE_CASE_DOCUMENTS), strict=True
    )
    group_ids = [
        min_id_in_group(ids, group)
        for group in set(reference_near_duplicate_groups(fingerprints))
    ]
    assert row_multiset(zip(row.doc_id for row in rows)) == row_multiset(zip(group_ids))
    assert (group_ids.count(7), group_ids.count(None)) == (2, 1)
    assert colliding_columns_preserved(rows)


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_tiling_skewed_segments_preserves_connected_components(spark, max_distance):
    rng = random.Random(max_distance)

    def flip_random_bits(center, bit_positions, flip_limit):
        return center ^ sum(
            1 << bit for bit in rng.sample(bit_positions, rng.randrange(flip_limit))
        )

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    fingerprints = [
        flip_random_bits(center, range(64), max_distance + 3)
        for center in centers
        for _ in range(5)
    ]
    fingerprints += [
        flip_random_bits(centers[2], [*range(14), 31, 32, 63], 12) for _ in range(200)
    ]
    signed = [fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints]
    links = find_fingerprint_links(
        create_df(spark, zip(signed), "fingerprint bigint"), max_distance, tile_rows=8
    ).collect()
    linked_pairs = {frozenset(link) for link in links}
    actual = reference_connected_components(
        len(fingerprints),
        lambda a, b: signed[a] == signed[b] or {signed[a], signed[b]} in linked_pairs,
    )
    assert actual == reference_near_duplicate_groups(fingerprints, max_distance)


def test_variants_are_not_broadcast_even_when_files_are_small(spark):
    links_df = find_fingerprint_links(
        create_df(spark, zip([0, 7, -1]), "fingerprint bigint")
    )
    assert re.findall(r"(\w+Join) \[variant", executed_plan(links_df)) == [
        "SortMergeJoin"
    ]
    assert row_multiset(links_df) == row_multiset([(7, 0)])


def test_components_of_many_near_duplicates_are_not_broadcast(spark, written_plans):
    num_pairs = 40_000
    fingerprints_df = materialize(
        spark.range(2 * num_pairs).selectExpr(
            "id AS doc_id", "xxhash64(id) AS fingerprint"
        )
    )
    links_df = spark.range(num_pairs).selectExpr(
        "xxhash64(id) AS a", f"xxhash64(id + {num_pairs}) AS b"
    )
    components_df = with_components(
        fingerprints_df, "fingerprint", "doc_id", links_df
    ).select("doc_id", "component_id")
    assert set(
        re.findall(
            r"(\w+Join) \[", "".join([*written_plans, executed_plan(components_df)])
        )
    ) == {"SortMergeJoin"}
    assert row_multiset(components_df) == row_multiset(
        (doc_id, doc_id % num_pairs) for doc_id in range(2 * num_pairs)
    )
