"""Vectorized 64-bit substring hashing, deterministic across processes and machines."""

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a polynomial hash of `symbols[start:end]` for each span. Only the high bits are well mixed."""
    powers, inverses = _powers(len(symbols).bit_length())
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def kmer_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute `span_hashes` for every sliding window of `length` symbols, in text order."""
    return span_hashes(
        symbols, slice(0, len(symbols) - length + 1), slice(length, None)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return `_BASE` raised to the powers 1, 2, 3, ... and 0, -1, -2, ..., modulo 2**64."""
    powers = np.full(1 << bits, _BASE, np.uint64).cumprod()
    inverse_powers = np.full(1 << bits, pow(_BASE, -1, 1 << 64), np.uint64).cumprod()
    return powers, inverse_powers * _BASE
