"""Order MinHash fingerprints, which are sensitive to both edits and reordering within a text.

Each k-mer is tagged with its occurrence index so that repeats are distinct. Each hash function selects the few tagged
k-mers with the smallest hashes, and these are hashed in text order to form one signature entry. The probability that
two texts match in an entry decreases with their edit distance (Marçais, DeBlasio,
Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    lower,
    lpad,
    transform,
    zip_with,
)

from cupel.llm.columns import text_bytes
from cupel.llm.hashing import code_points, kmer_hashes, splitmix64_mix
from cupel.llm.tasks import map_rows

# Number of k-mers per chunk when hashing them and ranking them under all hash functions.
_STRETCH_KMERS = 2048


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of `entries` hashes, each over `tuple_length` k-mers of `kmer_chars` characters."""

    kmer_chars: int = 8
    tuple_length: int = 2
    entries: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.kmer_chars, self.tuple_length, self.entries) < 1:
            raise ValueError("kmer_chars, tuple_length and entries must be positive")

    def columns(self, spark: SparkSession, *texts: Column | str) -> list[Column]:
        """Return one signature column (an integer array) per text column, computed in a single pass.

        The previous row's signatures are cached, so a text repeated in consecutive rows isn't rehashed.
        """
        signature_cache: dict[bytes, np.ndarray] = {}

        def compute_signatures(*row: bytes) -> list[np.ndarray]:
            nonlocal signature_cache
            signature_cache = {
                text: (
                    signature_cache[text]
                    if text in signature_cache
                    else self.signature(text)
                )
                for text in row
            }
            return [signature_cache[text] for text in row]

        signatures = map_rows(
            spark, compute_signatures, "array<array<int>>", *map(text_bytes, texts)
        )
        return [signatures[i] for i in range(len(texts))]

    def signature(self, text: bytes) -> np.ndarray:
        """Compute the signature of a UTF-8 encoded text."""
        kmers = self._kmers(code_points(text.decode(errors="replace")))
        entries = self._multipliers.astype(np.uint64).ravel()
        for positions in np.sort(
            self._smallest(_hash_kmer_occurrences(kmers)), axis=1
        ).T:
            entries = splitmix64_mix(entries + kmers[positions])
        return entries.astype(np.int32)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One multiplier per hash function. Each is odd, so it permutes the 32-bit integers."""
        return (
            np.random.RandomState(self.seed).randint(
                0, 2**32, (self.entries, 1), np.uint32
            )
            | 1
        )

    def _kmers(self, characters: np.ndarray) -> np.ndarray:
        length = min(self.kmer_chars, len(characters))
        chunk_starts = range(0, len(characters) - length + 1, _STRETCH_KMERS)
        chunks = (
            characters[start : start + _STRETCH_KMERS + length - 1] + 1
            for start in chunk_starts
        )
        return np.concatenate([kmer_hashes(chunk, length) for chunk in chunks])

    def _smallest(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the `tuple_length` smallest k-mers under each hash function."""
        chunk_top_k = [
            start
            + _pop_smallest_columns(
                self._multipliers * hashes[start : start + _STRETCH_KMERS],
                self.tuple_length,
            )
            for start in range(0, len(hashes), _STRETCH_KMERS)
        ]
        if len(chunk_top_k) == 1:
            return chunk_top_k[0]
        candidates = np.hstack(chunk_top_k)
        top_k = _pop_smallest_columns(
            self._multipliers * hashes[candidates], self.tuple_length
        )
        return np.take_along_axis(candidates, top_k, axis=1)


def add_fingerprints(
    documents: DataFrame, method: OrderMinHash | None = None
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, without a shuffle. Identical texts get identical fingerprints.

    Null text is treated as empty. A text shorter than a k-mer is treated as a single k-mer, and a text with too few
    k-mers to fill a tuple uses all of them. All rows are preserved, and other columns don't affect the fingerprint.
    """
    (fingerprint,) = (method or OrderMinHash()).columns(documents.sparkSession, "text")
    return documents.withColumn("fingerprint", fingerprint)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint entries: 1 for identical texts and near 0 for unrelated ones."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return array_size(matches) / array_size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per entry."""
    digits = transform(
        fingerprint,
        lambda entry: lpad(F.hex(entry.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"),
    )
    return lower(array_join(digits, ""))


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each (k-mer, occurrence index) pair."""
    # Pack the position into the low bits so that a single sort groups equal k-mers and keeps them in text order.
    index = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort((kmers & 0xFFFFFFFF80000000) | index)
    prefixes = sorted_keys & 0xFFFFFFFF80000000
    group_starts = np.maximum.accumulate(
        index * np.concatenate([[True], prefixes[1:] != prefixes[:-1]])
    )
    hashes = np.empty(len(kmers), np.uint32)
    hashes[(sorted_keys ^ prefixes).view(np.int64)] = splitmix64_mix(
        prefixes | (index - group_starts)
    )
    return hashes


def _pop_smallest_columns(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the `count` smallest values in each row, overwriting those values in `ranks`."""
    rows, columns = np.arange(len(ranks)), []
    for _ in range(min(count, ranks.shape[1])):
        columns.append(ranks.argmin(axis=1))
        ranks[rows, columns[-1]] = 0xFFFFFFFF
    return np.stack(columns, axis=1)
