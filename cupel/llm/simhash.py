"""Near-duplicate detection with SimHash, using signatures with one wildcard bit.

If two fingerprints within `max_distance` are split into `max_distance // 2 + 1` segments, some segment differs by at
most one bit. Masking that bit makes the segments equal. Each segment is therefore indexed once per wildcard bit, and
an equi-join on these variants finds every matching pair, which is then verified on all 64 bits. The segments are
twice as long as exact matching would allow, which produces far fewer false-positive candidates.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
)

from cupel.llm.columns import row_key, text_bytes, unpack_row, pack_row
from cupel.llm.links import spanning_forest, with_components
from cupel.llm.tasks import Batches, map_batches, map_rows
from cupel.operators.tiles import assign_tiles
from cupel.sources.scratch import materialize

_BITS = 64
_SHINGLE_SEED = 42

# Long texts are split into words one chunk at a time.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash(spark: SparkSession, text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `shingle_words` words is
    treated as a single shingle. A null text, or one without words, has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    return map_rows(
        spark, partial(_compute_fingerprint, shingle_words), "long", text_bytes(text)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 512,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, so all texts without words are
    in one group. Duplicate rows and ids count as separate documents. Rows with a null id are linked like any other,
    and `component_id` is null only if every id in the group is null.
    """
    grouped_df = _group_by_fingerprint(
        documents.select("doc_id", "text"), shingle_words, max_distance, tile_rows
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 512,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the one with the smallest id.

    All columns are preserved. Null ids sort last, and ties on the id are broken by a hash of the whole row.
    """
    grouped_df = _group_by_fingerprint(
        documents, shingle_words, max_distance, tile_rows
    )
    canonical_keys = grouped_df.groupBy("root").agg(F.min("row_key").alias("row_key"))
    distinct_df = documents.select(row_key(documents), pack_row()).dropDuplicates(
        ["row_key"]
    )
    return unpack_row(distinct_df.join(canonical_keys, "row_key"))


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = 512
) -> DataFrame:
    """Return edges that connect exactly those `fingerprint` values joined by a chain of pairs within `max_distance`.

    Duplicate fingerprints count once. Fingerprints with an equal segment are grouped into tiles of about `tile_rows`.
    Tile pairs are verified across the cluster, and each yields a spanning forest instead of all its matching pairs.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS - 1}, not {max_distance}"
        )
    variants = _generate_wildcard_variants(
        fingerprints.select("fingerprint").distinct(), max_distance // 2 + 1, tile_rows
    )
    # Differing segments join an unset wildcard bit to a set one. Equal ones share all variants, so use only the lowest.
    left = variants.filter("lowest OR NOT is_set").alias("a")
    right = variants.filter("lowest OR is_set").alias("b")
    is_ordered_pair = expr("(a.is_set, a.tile) <= (b.is_set, b.tile)")
    is_candidate = expr(
        f"size(a.members) + size(b.members) > 2 OR bit_count(a.members[0] ^ b.members[0]) BETWEEN 1 AND {max_distance}"
    )
    # Force a sort-merge join: Spark sizes the variants from the tile files, 100x too small, and would broadcast them.
    pairs = left.join(right.hint("merge"), ["variant", "wildcard"]).filter(
        is_ordered_pair & is_candidate
    )
    partitioned_df = pairs.select(
        col("a.members").alias("a"), col("b.members").alias("b")
    ).repartition("a", "b")
    return map_batches(
        partitioned_df, partial(_verify_candidates, max_distance), "a long, b long"
    )


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    fingerprint = simhash(documents.sparkSession, "text", shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        documents.select("doc_id", row_key(documents), fingerprint)
    )
    return with_components(
        fingerprints,
        "fingerprint",
        "doc_id",
        find_fingerprint_links(fingerprints, max_distance, tile_rows),
    )


def _generate_wildcard_variants(
    fingerprints: DataFrame, segment_count: int, tile_rows: int
) -> DataFrame:
    """Expand each tile of `members` with an equal segment into one row per `wildcard` bit and its masked `variant`."""
    segments = [
        struct(
            lit(low).alias("low"),
            lit(high - 1).alias("high"),
            col("fingerprint")
            .bitwiseAND(_to_signed(2**high - 2**low))
            .alias("segment"),
        )
        for low, high in pairwise(
            _BITS * index // segment_count for index in range(segment_count + 1)
        )
    ]
    segmented_df = materialize(fingerprints).select(
        "fingerprint", inline(array(*segments))
    )
    tile_groups = assign_tiles(
        segmented_df, "segment", "fingerprint", tile_rows
    ).groupBy("segment", "low", "high", "tile")
    tiles = materialize(tile_groups.agg(collect_list("fingerprint").alias("members")))
    wildcard_mask = expr("shiftleft(1L, wildcard)")
    return tiles.withColumn("wildcard", explode(sequence("low", "high"))).select(
        "wildcard",
        col("segment").bitwiseAND(bitwise_not(wildcard_mask)).alias("variant"),
        (col("segment").bitwiseAND(wildcard_mask) != 0).alias("is_set"),
        (col("wildcard") == col("low")).alias("lowest"),
        "tile",
        "members",
    )


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        forests = []
        for pair in zip(*batch.columns, strict=True):
            left, right = (tile.values.to_numpy() for tile in pair)
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            forests.append(spanning_forest(left[rows], right[columns]))
        yield pa.record_batch(
            list(spanning_forest(*np.concatenate(forests, axis=1))), ["a", "b"]
        )


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SHINGLE_SEED))),
            np.uint8,
        )
        bits = np.unpackbits(hashes).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of each chunk of a text, carrying trailing words over to the next chunk."""
    words, word_count = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words, word_count = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, word_count + len(new_words)
        yield map(
            b" ".join,
            zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
        )
    if 0 < word_count < shingle_words:
        yield iter([b" ".join(words)])


def _to_signed(value: int) -> int:
    return value - 2**_BITS if value >= 2 ** (_BITS - 1) else value
