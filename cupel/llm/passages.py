"""Exact substring deduplication across documents, using a bucketed suffix array.

A *window* is the first `min_length` bytes of a suffix. Its *seed* is the k-mer with the smallest hash, where k is about
a tenth of that length. Its *anchor* is the substring of just over half the window that starts with the seed or, if that
does not fit, ends with it (a mod-minimizer). Equal windows have equal anchors, so the anchor serves as the bucket key.
Adjacent windows usually share an anchor and are grouped into one *excerpt* of the text.

1. Shuffle only the anchor hashes to find the buckets shared by different texts. Other buckets need no sorting.
2. Range-partition the excerpts of those buckets evenly, which splits a skewed bucket across many tasks.
3. Build a suffix array for each block of excerpts (see `suffix_sort`). Equal windows are adjacent in it and are
   removed from every document except the first.
4. For buckets split across blocks, compare each block's first occurrences again across blocks.

Identical texts (by SHA-256) are processed once under their smallest id. Copies with a larger id are removed entirely.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    length,
    sha2,
    shiftleft,
    substring,
    unhex,
    xxhash64,
)

from cupel.llm.columns import text_bytes, unpack_row, pack_row
from cupel.llm.hashing import kmer_hashes, span_hashes
from cupel.llm.suffix_sort import sort_suffixes
from cupel.llm.tasks import Batches, map_batches, map_rows
from cupel.operators.joins import shuffle_lookup_join
from cupel.session import override_settings, get_shuffle_partitions
from cupel.sources.scratch import materialize, materialize_temporarily

_TEXT_KEY = ["doc_id", "text_hash"]

# Each step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Largest `min_length` for which an excerpt's encoded position (`place`) fits in 64 bits. See `_decode_positions`.
_MAX_WINDOW_LENGTH = (1 << 15) - 1

# Hashes don't compress, so the routing key keeps only this many bits to distinguish anchors within a partition.
# Collisions cause unnecessary sorting but do not affect the result.
_ROUTE_BITS = 32

# Per-task memory limits: windows hashed, excerpts emitted, and window bytes sorted at a time.
_WINDOWS_PER_CHUNK = 1 << 16
_EXCERPTS_PER_BATCH = 1 << 18
_BLOCK_BYTES = 1 << 24


def find_repeated_passages(documents: DataFrame, min_length: int = 50) -> DataFrame:
    """Mark every byte in a `min_length`-byte substring that also occurs in a document with a smaller id.

    Texts are compared as raw UTF-8, and matches never span documents. All rows are kept, with these columns added:
    - `removed_spans`: the `start` and `end` of each maximal run of marked bytes;
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the remaining bytes decoded as text, dropping characters that were split by a span boundary.

    A null text is treated as empty, and its `kept_text` is null. Repeats within a text or between rows with the
    same id are kept. Rows with a null id are left unchanged and do not affect other rows.
    """
    return unpack_row(
        _apply_passage_removal(documents, min_length),
        removed_spans=col("cut.removed_spans"),
        kept_bytes=coalesce("cut.kept_bytes", text_bytes("row.text")),
        kept_text=coalesce("cut.kept_text", "row.text"),
    )


def remove_repeated_passages(documents: DataFrame, min_length: int = 50) -> DataFrame:
    """Return the same rows and columns, with `text` replaced by the `kept_text` of `find_repeated_passages`."""
    return unpack_row(
        _apply_passage_removal(documents, min_length),
        text=coalesce("cut.kept_text", "row.text"),
    )


def _apply_passage_removal(documents: DataFrame, min_length: int) -> DataFrame:
    if not 2 <= min_length <= _MAX_WINDOW_LENGTH:
        raise ValueError(
            f"min_length must be from 2 to {_MAX_WINDOW_LENGTH}, not {min_length}"
        )
    spark = documents.sparkSession
    keyed_df = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), pack_row()
    )
    texts = keyed_df.select(*_TEXT_KEY, text_bytes("row.text").alias("text"))
    texts = texts.filter(col("doc_id").isNotNull() & (length("text") >= min_length))
    with (
        override_settings(spark, _SHUFFLE_CLEANUP_CONF),
        materialize_temporarily(
            texts.select(*_TEXT_KEY, _text_digest(), length("text").alias("length"))
        ) as digests,
        materialize_temporarily(
            _find_candidate_positions(texts, digests, min_length)
        ) as positions,
        materialize_temporarily(
            _extract_excerpts(texts, positions, min_length)
        ) as excerpts,
        materialize_temporarily(_sort_buckets(excerpts, min_length)) as matches,
    ):
        spans = materialize(_collect_spans_by_text(matches, digests))

    result_type = "struct<removed_spans: array<struct<start: long, end: long>>, kept_bytes: binary, kept_text: string>"
    removal_result = map_rows(
        spark, _remove_spans, result_type, text_bytes("row.text"), col("spans")
    )
    return keyed_df.join(spans, _TEXT_KEY, "left").withColumn("cut", removal_result)


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _find_candidate_positions(
    texts: DataFrame, digests: DataFrame, min_length: int
) -> DataFrame:
    """Return the positions of excerpts whose anchor may occur in another text, keyed by each text's smallest id."""
    contents = texts.select(xxhash64(_text_digest()).alias("content"), "text")
    route_bits = _ROUTE_BITS + get_shuffle_partitions(texts.sparkSession).bit_length()
    anchor_schema = "shared boolean, content long, route long, place long"
    anchors = map_batches(
        contents, partial(_emit_anchors, min_length, route_bits), anchor_schema
    )
    partitioned_df = anchors.repartition("route").sortWithinPartitions("route")
    shared_df = map_batches(
        partitioned_df, _filter_shared_routes, "content long, place long"
    )
    positions = shared_df.groupBy("content").agg(collect_set("place").alias("places"))
    canonical_df = digests.groupBy("digest", "text_hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_df = canonical_df.select(*_TEXT_KEY, xxhash64("digest").alias("content"))
    return positions.join(canonical_df.hint("merge"), "content").drop("content")


def _extract_excerpts(
    texts: DataFrame, places: DataFrame, min_length: int
) -> DataFrame:
    """Extract the excerpt at each position. Adjacent excerpts overlap, so they compress well in this order."""
    return map_batches(
        texts.dropDuplicates(_TEXT_KEY).join(places, _TEXT_KEY),
        partial(_slice_excerpts, min_length),
        "doc_id long, text_hash long, place long, excerpt binary",
    )


def _sort_buckets(excerpts: DataFrame, min_length: int) -> DataFrame:
    """Return the spans to remove, plus windows that may also occur in another block (bytes in `undecided`)."""
    num_offsets = _count_anchor_offsets(min_length)
    offset = (col("place") % num_offsets).cast("int")
    anchor = xxhash64(substring("excerpt", offset + 1, min_length - num_offsets + 1))
    partitioned_df = excerpts.repartitionByRange(
        anchor, "excerpt", *_TEXT_KEY
    ).withColumn("anchor", anchor)
    schema = "doc_id long, text_hash long, start long, end long, undecided binary"
    return map_batches(
        partitioned_df.sortWithinPartitions("anchor", "excerpt"),
        partial(_find_duplicates_in_batches, min_length),
        schema,
    )


def _collect_spans_by_text(matches: DataFrame, digests: DataFrame) -> DataFrame:
    """Resolve undecided windows and duplicate texts, then collect each text's `spans` as packed (start, end) longs."""
    is_undecided = col("undecided").isNotNull()
    windows = matches.filter(~is_undecided).unionByName(
        _filter_later_occurrences(matches.filter(is_undecided), "undecided")
    )
    passage_spans = windows.select(
        *_TEXT_KEY, (shiftleft("start", 32) + col("end")).alias("span")
    )
    full_spans = (
        _filter_later_occurrences(digests, "digest")
        .select(*_TEXT_KEY, col("length").alias("span"))
        .distinct()
    )
    return (
        passage_spans.unionByName(full_spans)
        .groupBy(*_TEXT_KEY)
        .agg(collect_list("span").alias("spans"))
    )


def _filter_later_occurrences(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` also occurs with a smaller id."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    first_ids = materialize(
        id_ranges.filter(col("first_id") < col("last_id")).drop("last_id")
    )
    return (
        shuffle_lookup_join(rows, first_ids, key)
        .filter(col("doc_id") > col("first_id"))
        .drop("first_id")
    )


def _count_anchor_offsets(min_length: int) -> int:
    """Return the number of possible anchor offsets within a window. The seed has twice as many."""
    return (min_length - max(min_length // 10, 1) + 1) // 2


def _decode_positions(
    places: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed positions into each excerpt's start, window count and anchor offset."""
    num_offsets = _count_anchor_offsets(min_length)
    return (
        places // num_offsets**2,
        places // num_offsets % num_offsets + 1,
        places % num_offsets,
    )


def _iter_excerpts(
    text: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the encoded positions and anchor hashes of a text's excerpts, one chunk at a time."""
    num_offsets = _count_anchor_offsets(min_length)
    for chunk_start in range(0, len(text) - min_length + 1, _WINDOWS_PER_CHUNK):
        chunk = text[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + min_length - 1]
        hashes = kmer_hashes(chunk, min_length - 2 * num_offsets + 1)
        # Pack the position into the low 32 bits so that the sliding minimum picks the leftmost hash on ties.
        minima = (hashes & 0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < 2 * num_offsets:
            step = min(width, 2 * num_offsets - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        seeds = (minima & 0xFFFFFFFF).view(np.int64)
        window_anchors = np.where(
            seeds - np.arange(len(seeds)) < num_offsets, seeds, seeds - num_offsets
        )
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(window_anchors[1:] != window_anchors[:-1]) + 1,
                [len(window_anchors)],
            ]
        )
        starts = bounds[:-1]
        anchors = window_anchors[bounds[:-1]]
        positions = (
            ((chunk_start + starts) * num_offsets + bounds[1:] - starts - 1)
            * num_offsets
            + anchors
            - starts
        )
        yield positions, span_hashes(
            chunk, anchors, anchors + min_length - num_offsets + 1
        ).view(np.int64)


def _emit_anchors(min_length: int, route_bits: int, batches: Batches) -> Batches:
    chunks, excerpt_count, seen = [], 0, set()
    for batch in batches:
        for content_hash, text in zip(
            batch["content"].to_pylist(), batch["text"], strict=True
        ):
            if content_hash in seen:
                continue
            for positions, hashes in _iter_excerpts(
                np.frombuffer(text.as_buffer(), np.uint8), min_length
            ):
                chunks.append((content_hash, positions, hashes))
                excerpt_count += len(positions)
                if excerpt_count >= _EXCERPTS_PER_BATCH:
                    yield _route_anchors(chunks, route_bits)
                    chunks, excerpt_count, seen = [], 0, set()
            seen.add(content_hash)
    if chunks:
        yield _route_anchors(chunks, route_bits)


def _route_anchors(
    chunks: list[tuple[int, np.ndarray, np.ndarray]], route_bits: int
) -> pa.RecordBatch:
    """Assign each excerpt a routing key, using the anchor hash for the first text that contains the anchor.

    Later excerpts with that anchor are already known to be shared, so they get one arbitrary routing key per chunk.
    """
    content_hashes, positions, hashes = zip(*chunks, strict=True)
    counts = [len(chunk_positions) for chunk_positions in positions]
    hashes = np.concatenate(hashes)
    chunk_indices = np.repeat(np.arange(len(counts)), counts)
    # Dictionary encoding numbers the distinct hashes in order of first appearance.
    anchor_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    first_chunk_indices = chunk_indices[
        np.diff(np.maximum.accumulate(anchor_ids), prepend=-1) > 0
    ]
    is_repeat = chunk_indices != first_chunk_indices[anchor_ids]
    unused_bits = 64 - route_bits
    routes = np.where(is_repeat, hashes.sum() + chunk_indices, hashes >> unused_bits)
    return pa.record_batch(
        {
            "shared": np.bincount(anchor_ids, is_repeat)[anchor_ids] > 0,
            "content": np.repeat(content_hashes, counts),
            "route": routes << unused_bits,
            "place": np.concatenate(positions),
        }
    )


def _filter_shared_routes(batches: Batches) -> Batches:
    """Keep routes that have multiple texts, are flagged as shared, or may continue across a batch boundary."""
    for batch in batches:
        content_hashes = batch["content"].to_numpy()
        is_route_start = np.concatenate(
            [[True], np.diff(batch["route"].to_numpy()) != 0]
        )
        starts = np.flatnonzero(is_route_start)
        is_shared = np.logical_or.reduceat(
            batch["shared"].to_numpy(zero_copy_only=False), starts
        )
        is_shared |= np.minimum.reduceat(content_hashes, starts) < np.maximum.reduceat(
            content_hashes, starts
        )
        is_shared[[0, -1]] = True
        yield batch.select(["content", "place"]).filter(
            is_shared[np.cumsum(is_route_start) - 1]
        )


def _slice_excerpts(min_length: int, batches: Batches) -> Batches:
    for batch in batches:
        texts, parent_indices = (
            batch["text"].to_pylist(),
            pc.list_parent_indices(batch["places"]).to_numpy(),
        )
        all_positions = batch["places"].flatten().to_numpy()
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for offset in range(0, len(parent_indices), _EXCERPTS_PER_BATCH):
            rows = parent_indices[offset : offset + _EXCERPTS_PER_BATCH]
            positions = all_positions[offset : offset + _EXCERPTS_PER_BATCH]
            starts, counts, _ = _decode_positions(positions, min_length)
            ends = starts + counts + min_length - 1
            bounds = zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)
            excerpts = pa.array(
                [texts[row][start:end] for row, start, end in bounds], pa.binary()
            )
            position_batch = (
                batch.select(_TEXT_KEY)
                .take(rows)
                .append_column("place", pa.array(positions))
            )
            # Texts with colliding `content` hashes also receive each other's positions, which may be out of bounds.
            yield position_batch.append_column("excerpt", excerpts).filter(
                ends <= lengths[rows]
            )


def _find_duplicates_in_batches(min_length: int, batches: Batches) -> Batches:
    block_rows = max(_BLOCK_BYTES // (min_length * (min_length // 2 + 1)), 16)
    for batch in batches:
        for offset in range(0, len(batch), block_rows):
            yield from _find_duplicates_in_block(
                batch.slice(offset, block_rows), min_length
            )


def _find_duplicates_in_block(block: pa.RecordBatch, min_length: int) -> Batches:
    """Yield the duplicate spans and undecided windows of a block of excerpts sorted by anchor and bytes."""
    doc_ids, positions, anchors = (
        block[name].to_numpy() for name in ("doc_id", "place", "anchor")
    )
    excerpt_starts, counts, _ = _decode_positions(positions, min_length)
    rows, window_offsets = _expand_windows(counts)
    starts = excerpt_starts[rows] + window_offsets
    is_duplicate = (
        _min_doc_id_per_window(block, rows, window_offsets, min_length) < doc_ids[rows]
    )

    def build_matches(
        first: np.ndarray, last: np.ndarray, undecided: list[bytes | None]
    ) -> pa.RecordBatch:
        matches = (
            block.select(_TEXT_KEY)
            .take(rows[first])
            .append_column("start", pa.array(starts[first]))
        )
        matches = matches.append_column("end", pa.array(starts[last] + min_length))
        return matches.append_column("undecided", pa.array(undecided, pa.binary()))

    # All windows of an excerpt overlap, so its duplicate windows merge into a single span.
    duplicates = np.flatnonzero(is_duplicate)
    first = duplicates[np.diff(rows[duplicates], prepend=-1) != 0]
    last = duplicates[np.diff(rows[duplicates], append=-1) != 0]
    yield build_matches(first, last, [None] * len(first))

    in_boundary_bucket = (anchors == anchors[0]) | (anchors == anchors[-1])
    candidates = np.flatnonzero(in_boundary_bucket[rows] & ~is_duplicate)
    excerpts = zip(
        block["excerpt"].take(rows[candidates]).to_pylist(),
        window_offsets[candidates].tolist(),
        strict=True,
    )
    yield build_matches(
        candidates,
        candidates,
        [excerpt[offset : offset + min_length] for excerpt, offset in excerpts],
    )


def _min_doc_id_per_window(
    block: pa.RecordBatch, rows: np.ndarray, window_offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, for each window, the smallest document id that has the same window in this block."""
    doc_ids, positions, anchors = (
        block[name].to_numpy() for name in ("doc_id", "place", "anchor")
    )
    excerpts = block["excerpt"]
    # Equal excerpts have equal suffixes, so add them to the suffix array only once, under their smallest id.
    is_new = np.concatenate(
        [
            [True],
            pc.not_equal(excerpts[1:], excerpts[:-1]).to_numpy(zero_copy_only=False),
        ]
    )
    distinct_rows = np.flatnonzero(is_new)
    text = np.frombuffer(b"".join(excerpts.take(distinct_rows).to_pylist()), np.uint8)
    _, counts, anchor_offsets = _decode_positions(positions[distinct_rows], min_length)
    excerpt_indices, offsets = _expand_windows(counts)
    suffix_starts = np.arange(len(excerpt_indices)) + excerpt_indices * (min_length - 1)

    # Equal windows also have the same anchor offset, so include it in the bucket key.
    anchor_ids = np.cumsum(np.diff(anchors[distinct_rows], prepend=anchors[0]) != 0)
    buckets = (anchor_ids * min_length + anchor_offsets)[excerpt_indices] - offsets
    suffix_array, lcp = sort_suffixes(text, suffix_starts, buckets, min_length)

    is_run_start = lcp < min_length
    min_doc_ids = np.minimum.reduceat(doc_ids, distinct_rows)[excerpt_indices]
    run_min_doc_ids = np.minimum.reduceat(
        min_doc_ids[suffix_array], np.flatnonzero(is_run_start)
    )
    min_doc_ids[suffix_array] = run_min_doc_ids[np.cumsum(is_run_start) - 1]
    return min_doc_ids[
        np.flatnonzero(offsets == 0)[np.cumsum(is_new) - 1][rows] + window_offsets
    ]


def _expand_windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-excerpt window counts into each window's excerpt index and its offset within that excerpt."""
    excerpt_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        excerpt_indices,
        np.arange(len(excerpt_indices)) - (np.cumsum(counts) - counts)[excerpt_indices],
    )


def _remove_spans(
    text: bytes, spans: np.ndarray | None
) -> tuple[list[tuple[int, int]], bytes | None, str | None]:
    """Return the merged spans and the remaining bytes and text. Unchanged texts yield nulls to avoid resending them."""
    if spans is None:
        return [], None, None
    spans = np.sort(spans)
    starts, ends = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    gaps = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.concatenate([[True], gaps])].tolist(),
        ends[np.concatenate([gaps, [True]])].tolist(),
    )
    parts = [
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    ]
    return (
        list(zip(starts, ends, strict=True)),
        b"".join(parts),
        "".join(part.decode(errors="ignore") for part in parts),
    )
