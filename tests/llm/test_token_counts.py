"""Tests for separator-based token counting on files with known document lengths."""

import random

import numpy as np
import pytest

from cupel.llm.token_counts import count_tokens, list_token_files
from tests.support import row_multiset, create_df

SEPARATOR = 0x0101


def write_documents(path, lengths, token_type="<u2", tail=0):
    """Write a token file with documents of the given lengths and return the expected count rows."""
    # When adjacent, these two token IDs contain the separator's bytes at an unaligned offset.
    body = np.resize([0x0100, 0x0001], max([*lengths, tail])).tolist()
    tokens, rows = [], []
    for index, length in enumerate([*lengths, tail] if tail else lengths):
        rows.append((path.name, index, len(tokens), length, index < len(lengths)))
        tokens += body[:length] + [SEPARATOR] * (index < len(lengths))
    np.array(tokens, token_type).tofile(path)
    return rows


def collect_with_file_names(counts_df):
    return row_multiset(
        (path.rpartition("/")[2], *rest) for path, *rest in counts_df.collect()
    )


@pytest.mark.parametrize(
    ("token_type", "block_tokens"),
    [("<u2", 1), ("<u2", 16), ("<u4", 7), (">u2", 1 << 22)],
)
def test_counts_documents_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    token_dir = tmp_path / "token files"
    token_dir.mkdir()
    lengths = [0, 0, 13, 15, 16, 200, 0, *random.Random(0).choices(range(40), k=20)]
    expected = [
        *write_documents(token_dir / "a.bin", lengths, token_type),
        *write_documents(token_dir / "b.bin", [3], token_type, tail=50),
        *write_documents(token_dir / "c.bin", [], token_type, tail=32),
        *write_documents(token_dir / "empty.bin", [], token_type),
    ]
    counts_df = count_tokens(
        list_token_files(spark, str(token_dir)), SEPARATOR, token_type, block_tokens
    )
    assert collect_with_file_names(counts_df) == row_multiset(expected)


def test_ignores_duplicate_or_null_listings_and_trailing_partial_token(spark, tmp_path):
    path = tmp_path / "a.bin"
    expected = write_documents(path, [2, 1])
    path.write_bytes(path.read_bytes() + b"\x01")
    listing = [
        (path.as_uri(), 11, 0),
        (path.as_uri(), 11, 0),
        (path.as_uri(), None, 1),
        (None, 4, 2),
    ]
    files_df = create_df(spark, listing, "path string, length bigint, start int")
    assert collect_with_file_names(count_tokens(files_df, SEPARATOR)) == row_multiset(
        expected
    )
    assert count_tokens(files_df.limit(0), SEPARATOR).count() == 0


def test_rejects_separator_out_of_range_for_token_type(spark):
    with pytest.raises(ValueError, match="doesn't fit"):
        count_tokens(create_df(spark, [], "path string, length bigint"), 100_257)
