"""Hash-based suffix sorting for one block of text within a task.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search over the length finds the
longest common extension of two suffixes, and the next byte determines their order. Mergesort uses this
logarithmic-time comparison. The result is then verified against the bytes, and if a hash collision made it incorrect,
the sort is retried with a different base. Collisions therefore affect run time but never correctness.
"""

import itertools
import random
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The product of two residues modulo this prime, and the difference of two such products, fit in 64 bits.
PRIME = 2**31 - 1


class SuffixComparer:
    """Vectorized comparison of the first `depth` bytes of suffix pairs. All suffixes must be at least that long."""

    def __init__(self, text: np.ndarray, depth: int, base: int, prime: int = PRIME):
        self._text = text
        self._depth = depth
        self._prime = prime
        powers = np.ones(1, np.int64)
        while len(powers) < len(text):
            powers = np.concatenate(
                [
                    powers,
                    powers[: len(text) - len(powers)]
                    * pow(base, len(powers), prime)
                    % prime,
                ]
            )
        self._powers = powers
        self._prefixes = np.concatenate([[0], np.cumsum(text * powers % prime) % prime])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix of the suffixes at `left` and `right`, up to `depth`."""
        left_prefix_hash = self._prefixes[left]
        right_prefix_hash = self._prefixes[right]
        left_power = self._powers[left]
        right_power = self._powers[right]
        length = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidate_length = np.minimum(length + (1 << bit), self._depth)
            # Each hash is scaled by the power at its start position, so cross-multiply to make them comparable.
            left_hash = (
                self._prefixes[left + candidate_length] - left_prefix_hash
            ) * right_power
            right_hash = (
                self._prefixes[right + candidate_length] - right_prefix_hash
            ) * left_power
            length = np.where(
                (left_hash - right_hash) % self._prime == 0, candidate_length, length
            )
        return length

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the suffix at `left` sorts strictly before the suffix at `right`."""
        mismatch_offset = np.minimum(
            self.common_extension(left, right), self._depth - 1
        )
        return self._text[left + mismatch_offset] < self._text[right + mismatch_offset]


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    prime: int = PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their bucket and then by their first `depth` bytes.

    Returns the suffix array, as indices into `starts`, and the LCP array: the length of the longest common prefix
    of each entry and the previous entry in the same bucket.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    index = np.arange(len(starts))
    is_bucket_start = np.diff(buckets[bucket_order], prepend=-1) != 0
    index_in_bucket = index - np.maximum.accumulate(index * is_bucket_start)
    non_first_indices = np.flatnonzero(index_in_bucket)
    for attempt in itertools.count():
        comparer = SuffixComparer(
            text, depth, random.Random(attempt).randrange(2, prime), prime
        )
        order = bucket_order[
            _mergesort(starts[bucket_order], index_in_bucket, comparer.precedes)
        ]
        previous_starts = starts[order[non_first_indices - 1]]
        current_starts = starts[order[non_first_indices]]
        lcp = np.zeros(len(starts), np.int64)
        lcp[non_first_indices] = comparer.common_extension(
            previous_starts, current_starts
        )
        if _verified(
            text, previous_starts, current_starts, lcp[non_first_indices], depth
        ):
            return order, lcp


def _mergesort(
    items: np.ndarray,
    index_in_bucket: np.ndarray,
    precedes: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the permutation that sorts each bucket of `items`. Each pass merges all pairs of adjacent runs at once."""
    order = np.arange(len(items))
    for level in range(int(index_in_bucket.max(initial=0)).bit_length()):
        width, current = 1 << level, items[order]
        right_indices = np.flatnonzero(index_in_bucket & width)
        left_starts = right_indices - index_in_bucket[right_indices] % (2 * width)
        # For each item of a right run, binary search the left run to count the items that sort before it.
        rank = np.zeros(len(right_indices), np.int64)
        for bit in reversed(range(level + 1)):
            candidate_rank = np.minimum(rank + (1 << bit), width)
            rank = np.where(
                precedes(
                    current[right_indices], current[left_starts + candidate_rank - 1]
                ),
                rank,
                candidate_rank,
            )
        insertion_points = (
            left_starts + rank - np.searchsorted(right_indices, left_starts)
        )
        order = np.insert(
            np.delete(order, right_indices), insertion_points, order[right_indices]
        )
    return order


def _verified(
    text: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    shared: np.ndarray,
    depth: int,
) -> bool:
    """Check the order and common prefix lengths of all adjacent suffixes against the actual bytes."""
    prefixes = sliding_window_view(text, depth)
    mismatches = prefixes[before] != prefixes[after]
    first_mismatch = mismatches.argmax(axis=1)
    actual_lcp = np.where(mismatches.any(axis=1), first_mismatch, depth)
    in_order = text[before + first_mismatch] <= text[after + first_mismatch]
    return bool(in_order.all()) and np.array_equal(shared, actual_lcp)
