"""Synthetic test data and naive reference implementations of the operators."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMNS = (
    "row",
    "row_key",
    "text_hash",
    "key",
    "node",
    "size",
    "start",
    "cut",
    "result",
    "judged",
    "a.b",
    "c`d",
)

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tü",
    "vas",
    "zo",
    "bré",
    "din",
    "pha",
    "sul",
    "ge",
    "ña",
    "ort",
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic sentences of nonsense words from `seed`."""
    rng = random.Random(repr(seed))
    separators = [" "] * 8 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=3)) + rng.choice(separators)
        for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 40_000)
EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 200), "web"),
    (2, generate_text(1, 200), "books"),
    (3, generate_text(1, 200).replace("ka", "KA", 3) + "end", "web"),
    (4, None, "web"),
    (5, "", None),
    (6, " \t\n", "Ωmega"),
    (7, generate_text(7, 30), None),
    (7, generate_text(7, 30), None),
    (7, generate_text("other", 30), "web"),
    (None, generate_text(1, 200), "web"),
    (None, generate_text("no id", 30), ""),
    (None, None, None),
    (-5, "😀" * 20 + "\x00 short", "books"),
    (2**62, "x" + "😀" * 14 + "😁 " + LONG_TEXT[70_000:70_300], "books"),
    (8, LONG_TEXT, "books"),
    (9, "a" * 3000, "web"),
    (10, "b" + "a" * 60 + " Two", "web"),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add the `COLLIDING_COLUMNS`, each holding its own name, and a map column to `df`."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in COLLIDING_COLUMNS),
        expr("map('k', 1)").alias("tags"),
    )


def colliding_columns_preserved(rows: Sequence) -> bool:
    """Return whether the columns added by `with_colliding_columns` are unchanged in the collected rows."""
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS) and all(
        row.tags == {"k": 1} for row in rows
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `data_dir` as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def reference_passage_dedup(
    documents: Sequence[Sequence], window_size: int
) -> list[tuple[tuple, bytes]]:
    """Return each document's removed spans and remaining bytes, computed by indexing every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in documents]
    min_id_by_window = {}
    for doc_id, text in sorted(pair for pair in texts if pair[0] is not None):
        for pos in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[pos : pos + window_size], doc_id)
    results = []
    for doc_id, text in texts:
        spans = []
        for pos in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[pos : pos + window_size]] < doc_id
            ):
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + window_size))
        kept_bytes = bytearray(text)
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        results.append((tuple(spans), bytes(kept_bytes)))
    return results


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = (
        [
            words[pos : pos + shingle_size]
            for pos in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[frozenset[int]]:
    """Return the connected component of each node, computed by checking every pair."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in combinations(range(num_nodes), 2):
        if b not in components[a] and has_edge(a, b):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return components


def min_id_in_group(ids: Sequence[int | None], group: frozenset[int]) -> int | None:
    return min(
        (ids[member] for member in group if ids[member] is not None), default=None
    )
