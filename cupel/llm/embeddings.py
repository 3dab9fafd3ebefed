"""Near-duplicate detection for embeddings, using collision counting over random one-dimensional projections.

Unit vectors with a small angle between them are close along most random directions. Vectors are sorted along each
direction, and two *collide* if one lies in a window centred on the other (query-aware LSH: Huang, Feng, Zhang,
Fang and Ng, VLDB 2015). Pairs with enough collisions are verified by exact cosine similarity. The minimum collision
count is derived from the binomial distribution and the target recall.

A window covers a fixed fraction of all vectors, so counting over the whole corpus would take quadratic time. Vectors
are therefore bucketed into cells of a few hundred by random-hyperplane LSH, and collisions are counted per cell.
Bucketing is repeated for as many rounds (`deals`) as the target recall requires, and each pair is only evaluated in
the first round in which it shares a cell.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    exists,
    explode,
    forall,
    format_string,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from cupel.llm.links import spanning_forest, with_components
from cupel.llm.tasks import map_rows
from cupel.operators.joins import shuffle_lookup_join
from cupel.operators.tiles import assign_tiles
from cupel.session import get_shuffle_partitions
from cupel.sources.scratch import materialize

# Window half-width, in standard deviations of the projected distance of a pair exactly at the threshold.
_WINDOW_STDDEVS = 1.65
# Number of vector components loaded per batch when verifying candidate pairs.
_VERIFY_COMPONENTS = 1 << 20


@dataclass(frozen=True)
class Calibration:
    """LSH parameters that achieve a target recall for pairs exactly at `threshold`."""

    threshold: float
    projections: int
    half_window: float
    min_collisions: int
    cell_bits: int
    deals: int
    seed: int

    @classmethod
    def for_recall(
        cls,
        threshold: float,
        recall: float,
        projections: int,
        num_cells: float,
        seed: int,
    ) -> "Calibration":
        """Derive parameters, splitting the false-negative budget evenly between collision counting and bucketing."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        miss_budget = (1 - recall) / 2
        collision_prob = math.erf(_WINDOW_STDDEVS / math.sqrt(2))
        binomial_pmf = [
            math.comb(projections, count)
            * collision_prob**count
            * (1 - collision_prob) ** (projections - count)
            for count in range(projections + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(binomial_pmf), miss_budget, side="right")
        )
        cell_bits = math.ceil(math.log2(max(num_cells, 1)))
        same_cell_prob = (1 - math.acos(threshold) / math.pi) ** cell_bits
        num_rounds = (
            math.ceil(math.log(miss_budget) / math.log1p(-same_cell_prob))
            if cell_bits
            else 1
        )
        half_window = _WINDOW_STDDEVS * math.sqrt(2 - 2 * threshold)
        return cls(
            threshold,
            projections,
            half_window,
            min_collisions,
            cell_bits,
            num_rounds,
            seed,
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.998,
    projections: int = 48,
    cell_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity is at least `threshold` and group them into connected components.

    Returns one row per input row with `vec_id`, `n_links` (the number of linked rows), `component_id` (the smallest
    id in the component) and `kept` (whether that is the row's own id). Pairs below the threshold are never linked.
    Pairs exactly at it are found with probability `recall`, closer pairs with higher probability, and exact
    duplicates always. Vectors are deduplicated before the search, and skewed cells are split into tiles whose pairs
    are distributed across the cluster.

    Vectors that are null, empty, all zero or contain a null or non-finite component are never linked, nor are vectors
    of different lengths. Duplicate rows and ids are treated as separate vectors, and all are `kept` if their id is
    the smallest. `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = col("embedding")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    node = when(
        is_valid,
        format_string("%016x%016x", xxhash64(vector), xxhash64(lit(1), vector)),
    )
    keyed_df = materialize(vectors.select("vec_id", node.alias("node"), "embedding"))
    by_node = keyed_df.dropna(subset="node").groupBy("node")
    distinct_df = materialize(
        by_node.agg(
            F.count("*").alias("copies"), any_value("embedding").alias("embedding")
        )
    )
    calibration = Calibration.for_recall(
        threshold, recall, projections, distinct_df.count() / cell_rows, seed
    )

    def search_tile_pair(tiles: pa.Table) -> pa.Table:
        return _search_tiles(tiles, calibration)

    group_keys = ["length", "deal", "code", "low_tile", "high_tile"]
    tile_pairs_df = _assign_tile_pairs(
        distinct_df, calibration, 2 * cell_rows
    ).repartition(get_shuffle_partitions(spark), *group_keys)
    links_df = materialize(
        tile_pairs_df.groupBy(*group_keys).applyInArrow(
            search_tile_pair, "node string, links long, relative string"
        )
    )

    duplicate_links_df = distinct_df.filter("copies > 1").select(
        "node", (col("copies") - 1).alias("links")
    )
    link_counts_df = (
        links_df.select("node", "links")
        .union(duplicate_links_df)
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    counted_df = materialize(
        shuffle_lookup_join(keyed_df.drop("embedding"), link_counts_df, "node").fillna(
            {"n_links": 0}
        )
    )
    components_df = with_components(
        counted_df, "node", "vec_id", links_df.select("node", "relative")
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return components_df.select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )


def _assign_tile_pairs(
    distinct_df: DataFrame, calibration: Calibration, tile_rows: int
) -> DataFrame:
    """Replicate each vector once per LSH round (`deal`) and per tile pair in its cell that includes its `tile`."""
    codes = map_rows(
        distinct_df.sparkSession,
        lambda vector: _cell_codes(vector, calibration),
        "array<long>",
        col("embedding"),
    )
    hashed_df = materialize(
        distinct_df.select("*", codes.alias("codes"), size("embedding").alias("length"))
    )
    bucketed_df = hashed_df.select(
        "*", posexplode("codes").alias("deal", "code")
    ).withColumns(
        {
            "cell": xxhash64("length", "deal", "code"),
            "earlier_codes": F.slice("codes", 1, col("deal")),
        }
    )
    tiled_df = assign_tiles(bucketed_df, "cell", "node", tile_rows)
    paired_df = tiled_df.withColumn(
        "other", explode(sequence(lit(0), col("tiles") - 1))
    )
    paired_df = paired_df.withColumns(
        {"low_tile": least("tile", "other"), "high_tile": greatest("tile", "other")}
    )
    return paired_df.drop("codes", "cell", "tiles", "other")


def _cell_codes(vector: np.ndarray, calibration: Calibration) -> np.ndarray:
    num_rounds = calibration.deals
    bits = calibration.cell_bits
    signs = (
        _random_directions(len(vector), num_rounds * bits, (calibration.seed, 0))
        @ _rescale_vectors(vector)
        > 0
    )
    return signs.reshape(num_rounds, bits) @ (1 << np.arange(bits))


def _search_tiles(tiles: pa.Table, calibration: Calibration) -> pa.Table:
    """Return each linked `node` in a tile pair with its link count (`links`) and spanning-forest root (`relative`)."""
    count = len(tiles)
    tile_ids = tiles["tile"].to_numpy()
    low_tile, high_tile, round_index = (
        tiles[name][0].as_py() for name in ("low_tile", "high_tile", "deal")
    )
    vectors = _rescale_vectors(
        tiles["embedding"].combine_chunks().flatten().to_numpy().reshape(count, -1)
    )
    norms = np.linalg.norm(vectors, axis=1)
    projected = (
        _random_directions(
            vectors.shape[1], calibration.projections, (calibration.seed, 1)
        )
        @ vectors.T
        / norms
    )

    queries = np.flatnonzero(tile_ids == low_tile)
    targets = np.flatnonzero(tile_ids == high_tile)
    is_candidate = (
        _count_collisions(projected[:, queries], projected[:, targets], calibration)
        >= calibration.min_collisions
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low_tile == high_tile else is_candidate
    )
    left, right = queries[rows], targets[columns]

    earlier_codes = (
        tiles["earlier_codes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(count, round_index)
    )
    is_link = np.zeros(len(left), bool)
    batch_size = max(_VERIFY_COMPONENTS // (vectors.shape[1] + round_index), 1)
    for start in range(0, len(left), batch_size):
        a = left[start : start + batch_size]
        b = right[start : start + batch_size]
        new_pairs = np.flatnonzero((earlier_codes[a] != earlier_codes[b]).all(axis=1))
        a, b = a[new_pairs], b[new_pairs]
        cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
        is_link[start + new_pairs] = cosines >= calibration.threshold
    return _summarize_links(tiles, left[is_link], right[is_link])


def _count_collisions(
    queries: np.ndarray, targets: np.ndarray, calibration: Calibration
) -> np.ndarray:
    """For each (query, target) pair, count the projections in which the target falls inside the query's window."""
    rank_type = np.min_scalar_type(targets.shape[1])
    counts = np.zeros(
        (queries.shape[1], targets.shape[1]),
        np.min_scalar_type(calibration.projections),
    )
    all_ranks = targets.argsort(axis=1).argsort(axis=1).astype(rank_type, order="C")
    for centres, sorted_targets, ranks in zip(
        queries, np.sort(targets, axis=1), all_ranks, strict=True
    ):
        start = np.searchsorted(
            sorted_targets, centres - calibration.half_window, side="left"
        ).astype(rank_type)
        end = np.searchsorted(
            sorted_targets, centres + calibration.half_window, side="right"
        ).astype(rank_type)
        # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
        counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
    return counts


def _summarize_links(tiles: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    nodes = tiles["node"]
    copy_counts = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    parents = np.arange(len(tiles))
    children, roots = spanning_forest(left, right)
    parents[children] = roots
    return pa.table(
        {"node": nodes, "links": link_counts, "relative": nodes.take(parents)}
    ).filter(link_counts > 0)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale to avoid overflow or underflow when squaring. A power of two preserves cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


@lru_cache(maxsize=8)
def _random_directions(length: int, count: int, seed: tuple[int, int]) -> np.ndarray:
    return np.random.RandomState(seed).standard_normal((count, length))
