"""Tests for the BPE transducers: parity with the `tokenizers` library and encode/decode round trips."""

import hashlib
import itertools
import json
import random

import numpy as np
import pytest
import tokenizers
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from cupel.llm.bpe import decode_ids, encode_texts
from cupel.llm.jobs import bpe_round_trip, resolve_tokenizer_file
from cupel.llm.tokenizer import Tokenizer
from cupel.llm.transducer import MergeTransducer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    colliding_columns_preserved,
    read_table_rows,
)
from tests.support import row_multiset, create_df

EDGE_CASE_FRAGMENTS = [
    *"aeİΣς'sS1²٣.<|≯́ \t\n\x00\x1c\x85\xa0 　한가😀",
    "<|endoftext|>",
    "</w>",
    "'ll",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    return Tokenizer(tokenizer_dir / request.param), tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / request.param)
    )


def assert_matches_reference_tokenizer(tokenizer_pair, text):
    tokenizer, reference = tokenizer_pair
    ids = np.frombuffer(b"".join(tokenizer.encode(text)), "<u4").tolist()
    assert ids == reference.encode(text, add_special_tokens=False).ids
    decoder = tokenizer.decoder()
    assert decoder.feed(ids) + decoder.finish() == reference.decode(
        ids, skip_special_tokens=False
    )


@trials(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30)
)
def test_arbitrary_text_matches_reference(both, fragments):
    assert_matches_reference_tokenizer(both, "".join(fragments))


def test_first_two_unicode_planes_match_reference(both):
    characters = (
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert_matches_reference_tokenizer(
        both, " ".join(f"a{character}." for character in characters)
    )


@pytest.mark.parametrize("alphabet", ["a", "=-", "ab", "etaoinshr", "éß漢字"])
def test_words_longer_than_window_match_reference(both, alphabet):
    assert_matches_reference_tokenizer(
        both, "".join(random.Random(0).choices(alphabet, k=6000))
    )


def test_unbounded_word_emits_first_token_within_one_window(both):
    transducer = both[0].transducer
    read_counter = itertools.count()
    next(transducer.tokens(64 + position % 7 for position in read_counter))
    assert transducer.lookahead < next(read_counter) <= transducer.window_size < 500


def test_lookahead_covers_merge_chain_where_last_symbol_determines_first_token():
    transducer = MergeTransducer(
        [(symbol, symbol + 1, 100 + symbol) for symbol in reversed(range(9))]
    )
    assert transducer.lookahead == 9
    assert list(transducer.tokens(range(10))) == [100, 102, 104, 106, 108]
    assert list(transducer.tokens(range(9))) == [0, 101, 103, 105, 107]
    for padding in range(50):
        assert list(transducer.tokens([50] * padding + list(range(10))))[padding:] == [
            100,
            102,
            104,
            106,
            108,
        ]


def test_rejects_merges_with_unbounded_lookahead():
    with pytest.raises(ValueError, match="later merge"):
        MergeTransducer([(3, 0, 4), (0, 1, 3)])


def test_incremental_decoding_matches_batch_decoding(both):
    tokenizer, reference = both
    ids = random.Random(0).choices(
        [*range(300), *range(tokenizer.size - 20, tokenizer.size)], k=3000
    )
    decoder = tokenizer.decoder()
    chunks = [decoder.feed([token]) for token in ids]
    assert "".join(chunks) + decoder.finish() == reference.decode(
        ids, skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizer_type(tokenizer_dir, tmp_path):
    config = json.loads(
        (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported kinds"):
        Tokenizer(tmp_path / "other.json")


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_losslessly(
    odd_documents, no_documents, tokenizer_dir, packed
):
    tokenizer_file = tokenizer_dir / "byte_bpe_50k.json"
    rows = decode_ids(
        encode_texts(odd_documents, tokenizer_file, packed=packed), tokenizer_file
    ).collect()
    assert row_multiset((row.doc_id, row.decoded) for row in rows) == row_multiset(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert colliding_columns_preserved(rows)
    assert encode_texts(no_documents, tokenizer_file, packed=packed).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, tokenizer_dir):
    tokenizer_file = resolve_tokenizer_file(tokenizer_dir)
    ids = tokenizers.Tokenizer.from_file(str(tokenizer_file)).encode("Grüße, Welt").ids
    df = create_df(spark, [(None,), ([None, -1, *ids, 10**6],)], "ids array<bigint>")
    assert [
        row.decoded for row in decode_ids(df, tokenizer_file, readable=True).collect()
    ] == ["", "grüße , welt "]


def test_job_digests_match_reference(spark, small_data, tokenizer_dir):
    reference = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_file(tokenizer_dir))
    )
    expected = []
    for doc_id, text in read_table_rows(small_data, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert row_multiset(bpe_round_trip(spark, small_data)) == row_multiset(expected)
