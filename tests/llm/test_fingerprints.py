"""Tests for Order MinHash against the exact probability that two texts select the same k-mer tuple."""

from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql.functions import lit

from cupel.llm import fingerprints
from cupel.llm.fingerprints import (
    OrderMinHash,
    add_fingerprints,
    fingerprint_to_hex,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    colliding_columns_preserved,
    generate_text,
)
from tests.support import row_multiset

TEXT = generate_text("original", 40)


def signature_similarity(left, right, hasher):
    return (hasher.signature(left.encode()) == hasher.signature(right.encode())).mean()


def numbered_positions(text, kmer_length):
    occurrences, positions = Counter(), {}
    for pos in range(len(text) - kmer_length + 1):
        kmer = text[pos : pos + kmer_length]
        positions[kmer, occurrences[kmer]] = pos
        occurrences[kmer] += 1
    return positions


@pytest.mark.parametrize(
    "other",
    [
        TEXT,
        TEXT[:100] + "x" + TEXT[100:],
        TEXT[:240] + generate_text("tail", 10),
        TEXT[160:] + TEXT[:160],
        " ".join(reversed(TEXT.split(" "))),
        generate_text("unrelated", 40),
    ],
    ids=[
        "same",
        "insertion",
        "new tail",
        "halves swapped",
        "words reversed",
        "unrelated",
    ],
)
def test_similarity_matches_probability_of_shared_kmer_pair_in_same_order(other):
    left_positions = numbered_positions(TEXT, 8)
    right_positions = numbered_positions(other, 8)
    shared_pairs = combinations(left_positions.keys() & right_positions.keys(), 2)
    num_concordant = sum(
        (left_positions[a] < left_positions[b])
        == (right_positions[a] < right_positions[b])
        for a, b in shared_pairs
    )
    probability = num_concordant / comb(len(left_positions | right_positions), 2)
    assert signature_similarity(
        TEXT, other, OrderMinHash(entries=4000)
    ) == pytest.approx(probability, abs=0.03)


def test_signature_is_sensitive_to_repeat_count():
    assert signature_similarity(TEXT * 2, TEXT * 8, OrderMinHash(entries=1000)) < 0.15


def test_long_text_signature_covers_full_text_and_is_independent_of_chunk_size(
    monkeypatch,
):
    hasher = OrderMinHash(tuple_length=3)
    signature = hasher.signature(LONG_TEXT.encode())
    assert (
        0.1
        < signature_similarity(LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) * 3 // 4], hasher)
        < 0.7
    )
    monkeypatch.setattr(fingerprints, "_STRETCH_KMERS", 30_001)
    assert (hasher.signature(LONG_TEXT.encode()) == signature).all()


def test_texts_shorter_than_kmer_have_distinct_signatures():
    texts = [
        b"",
        b"\x00",
        b"\x00\x00",
        b"a",
        b"b",
        b"ab",
        b"ba",
        b"abcdefgh",
        b"abcdefghi",
    ]
    assert len({OrderMinHash().signature(text).tobytes() for text in texts}) == len(
        texts
    )


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(
    odd_documents, no_documents
):
    first_signature = lit(
        OrderMinHash().signature(EDGE_CASE_DOCUMENTS[0][1].encode()).tolist()
    )
    fingerprinted_df = add_fingerprints(odd_documents)
    rows = fingerprinted_df.withColumns(
        {
            "hex": fingerprint_to_hex("fingerprint"),
            "near": fingerprint_similarity("fingerprint", first_signature),
        }
    ).collect()
    assert row_multiset(row[:3] for row in rows) == row_multiset(EDGE_CASE_DOCUMENTS)
    texts = {row.text or "" for row in rows}
    assert (
        len({row.hex for row in rows})
        == len({(row.hex, row.text or "") for row in rows})
        == len(texts)
    )
    similarity_by_id = {row.doc_id: row.near for row in rows}
    assert (
        similarity_by_id[2] == 1 > similarity_by_id[3] > 0.7
        and similarity_by_id[8] == similarity_by_id[4] == 0
    )
    assert colliding_columns_preserved(rows)
    assert add_fingerprints(no_documents).collect() == []
