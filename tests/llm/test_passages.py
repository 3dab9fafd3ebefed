"""Tests for suffix sorting and passage deduplication against brute-force references that enumerate every window."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from cupel.llm import passages, suffix_sort
from cupel.llm.jobs import repeated_passages
from cupel.llm.passages import find_repeated_passages, remove_repeated_passages
from cupel.operators.shaping import union_by_name
from cupel.session import override_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    colliding_columns_preserved,
    reference_passage_dedup,
    generate_text,
    read_table_rows,
)
from tests.support import LARGE_TABLE_CONF, row_multiset, create_df


def assert_sorts_like_python(text, depth, bucket_count, **options):
    starts = np.arange(len(text) - depth + 1)
    buckets = starts % bucket_count
    order, lcp_lengths = suffix_sort.sort_suffixes(
        np.frombuffer(text, np.uint8), starts, buckets, depth, **options
    )
    entries = sorted(
        (pos % bucket_count, text[pos : pos + depth], pos) for pos in starts.tolist()
    )
    assert order.tolist() == [pos for *_, pos in entries]
    for previous, current, lcp_length in zip(
        entries, entries[1:], lcp_lengths[1:], strict=False
    ):
        common_prefix_lengths = [
            size for size in range(depth + 1) if previous[1][:size] == current[1][:size]
        ]
        assert lcp_length == (
            max(common_prefix_lengths) if previous[0] == current[0] else 0
        )


@trials(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=20, max_size=300),
    st.integers(1, 20),
    st.integers(1, 5),
)
def test_sorts_suffixes_within_buckets(text, depth, bucket_count):
    assert_sorts_like_python(bytes(text), depth, bucket_count)


def test_sort_retries_on_hash_collision(monkeypatch):
    verify_results = []
    original_verify = suffix_sort._verified
    monkeypatch.setattr(
        suffix_sort,
        "_verified",
        lambda *args: verify_results.append(original_verify(*args))
        or verify_results[-1],
    )
    for seed in range(5):
        assert_sorts_like_python(
            bytes(random.Random(seed).choices(b"abc", k=60)), 16, 1, prime=251
        )
    assert not all(verify_results)


def test_job_matches_brute_force(spark, medium_data):
    documents = read_table_rows(medium_data, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            documents, reference_passage_dedup(documents, 50), strict=True
        )
    ]
    assert sum(row[2] > 0 for row in expected) > 50
    assert row_multiset(repeated_passages(spark, medium_data)) == row_multiset(expected)


def test_edge_case_rows_drop_only_passages_present_in_lower_ids(odd_documents):
    rows = find_repeated_passages(odd_documents).collect()
    expected = zip(
        EDGE_CASE_DOCUMENTS,
        reference_passage_dedup(EDGE_CASE_DOCUMENTS, 50),
        strict=True,
    )
    assert row_multiset(
        (row.doc_id, row.text, row.removed_spans, row.kept_bytes) for row in rows
    ) == row_multiset((doc_id, text, *result) for (doc_id, text, _), result in expected)
    kept_text_by_id = {row.doc_id: row.kept_text for row in rows}
    assert (
        kept_text_by_id[2],
        kept_text_by_id[4],
        kept_text_by_id[5],
        kept_text_by_id[10],
    ) == ("", None, "", "b Two")
    # The removed span ends inside the last emoji, which shares three of its four bytes with the others.
    assert kept_text_by_id[2**62].strip() == "x"
    assert colliding_columns_preserved(rows)


def test_results_are_exact_when_buckets_span_batches_and_tasks(spark):
    rng = random.Random(0)
    documents = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    documents += [
        (1000 - doc_id, "the same words in a third of all rows") for doc_id in range(75)
    ]
    small_batch_conf = {
        **LARGE_TABLE_CONF,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, small_batch_conf):
        actual = row_multiset(
            remove_repeated_passages(
                create_df(spark, documents, "doc_id int, text string"), min_length=13
            )
        )
    expected = zip(documents, reference_passage_dedup(documents, 13), strict=True)
    assert actual == row_multiset(
        (doc_id, kept_bytes.decode()) for (doc_id, _), (_, kept_bytes) in expected
    )


def test_removes_passage_from_duplicate_id_in_every_partition(spark):
    passage = generate_text("shared", 300)
    partitions = [[(5, passage), (3, passage)], [(5, f"Own words.{passage}")]]
    documents_df = union_by_name(
        create_df(spark, rows, "doc_id bigint, text string").coalesce(1)
        for rows in partitions
    )
    with override_settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        assert row_multiset(remove_repeated_passages(documents_df)) == row_multiset(
            [(3, passage), (5, ""), (5, "Own words.")]
        )


def test_removes_exact_duplicates_without_shuffling_their_excerpts(
    spark, monkeypatch, any_size
):
    sorted_row_counts = []
    original_sort = passages._sort_buckets
    monkeypatch.setattr(
        passages,
        "_sort_buckets",
        lambda *args: sorted_row_counts.append(args[0].count()) or original_sort(*args),
    )
    text = generate_text("copied", 2000)
    partitions = [
        [(9, text), (4, text), (None, text), (1, "short"), (2, text[:80])],
        [
            (4, text),
            (9, text),
            (9, generate_text("own", 20)),
            (3, "short"),
            (5, None),
            (6, text[-80:]),
        ],
        [(7, text), (8, None)],
    ]
    documents_df = union_by_name(
        create_df(spark, rows, "doc_id int, text string").coalesce(1)
        for rows in partitions
    )
    with override_settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        actual = row_multiset(find_repeated_passages(documents_df).drop("kept_text"))
    documents = [row for rows in partitions for row in rows]
    expected = zip(documents, reference_passage_dedup(documents, 50), strict=True)
    assert actual == row_multiset((*row, *result) for row, result in expected)
    # Each duplicate has over a thousand excerpts, so shuffling even one would exceed this limit.
    assert sorted_row_counts[0] < 100


def test_position_past_end_of_text_yields_no_excerpt():
    text = generate_text("longer", 40).encode()
    ((positions, _),) = passages._iter_excerpts(np.frombuffer(text, np.uint8), 50)
    batch = pa.record_batch(
        {
            "doc_id": [1],
            "text_hash": [2],
            "text": [text[:100]],
            "places": [positions[[0, -1]]],
        }
    )
    (excerpts,) = passages._slice_excerpts(50, [batch])
    assert excerpts["place"].to_pylist() == [positions[0]]


@trials(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\x00", b"ab" * 9, bytes(range(70))]), max_size=40
    ),
    st.integers(2, 64),
)
def test_excerpts_cover_each_window_once_and_equal_windows_share_anchors(
    fragments, window_size
):
    text = b"".join(fragments)
    window_starts = []
    anchors = {}
    for positions, hashes in passages._iter_excerpts(
        np.frombuffer(text, np.uint8), window_size
    ):
        for start, count, offset, anchor_hash in zip(
            *passages._decode_positions(positions, window_size), hashes, strict=True
        ):
            for pos in range(start, start + count):
                anchor = (start + offset - pos, anchor_hash)
                assert (
                    anchors.setdefault(text[pos : pos + window_size], anchor) == anchor
                )
                window_starts.append(pos)
    assert window_starts == list(range(len(text) - window_size + 1))


def test_anchors_are_sparse_and_compactly_encoded():
    # The first text spans several chunks, and the second text repeats all of its anchors.
    text = random.Random(0).randbytes(200_000)
    (anchor_batch,) = passages._emit_anchors(
        50, 40, [pa.record_batch({"content": [1, 2], "text": [text, text + b"!"]})]
    )
    content_ids, routing_keys, positions = (
        anchor_batch[name].to_numpy() for name in ("content", "route", "place")
    )
    assert (content_ids == 1).sum() < len(text) / 15
    assert not (routing_keys % 2**24).any()
    assert positions.max() < len(text) * 2**10
    assert len(set(routing_keys[content_ids == 2])) < 10
