"""Hierarchical weighted rendezvous hashing over regions, racks and shards, using built-in Spark functions.

At each level, every child draws an exponential arrival time from the hash of its name and the row's key, with its
weight as the rate. The row is assigned to the child with the earliest arrival, so each child is selected in proportion
to its weight. Draws are independent of siblings, so when weights change, a row only moves out of a subtree whose
weight decreased or into one whose weight increased.

A layout can also reserve shards that aren't open yet. The arrival time of a subtree with reserved shards is that of
its first *open* shard, which adds a delay determined by the draws within the subtree. Opening a shard lowers its
ancestors' arrival times only for the rows that select it, so it receives its proportional share and no other rows move.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    create_map,
    from_json,
    lit,
    log,
    map_concat,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from cupel.llm.columns import row_hash, unpack_row, pack_row
from cupel.operators.ordering import add_row_number

_LEVELS = 3
_CHILD_TYPE = "struct<node: int, name: string, weight: double, any_open: boolean, all_open: boolean>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A shard that isn't open is reserved in the layout but receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    is_open: bool = True


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build equal-weight shards numbered from 0, filling racks in order and reserving the rest of the last region."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            is_open=number < num_shards,
        )
        for number in range(
            math.ceil(num_shards / shards_per_region) * shards_per_region
        )
    ]


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add the column `name` with each row's shard number, without a shuffle.

    The assignment depends only on `key` and the layout. Rows with the same key share a shard, including null keys.
    """
    tree = _ShardTree(layout)
    traversal_df = df.select(
        xxhash64(key).alias("key"), pack_row(), lit(0).alias("node")
    )
    traversal_df = traversal_df.withColumn(
        "delays", create_map().cast("map<int, double>")
    )
    for depth in reversed(range(1, _LEVELS)):
        if nodes := tree.partly_open(depth):
            delays = map_from_arrays(lit(nodes), transform(lit(nodes), tree.delay))
            traversal_df = traversal_df.withColumn(
                "delays", map_concat("delays", delays)
            )
    for _ in range(_LEVELS):
        traversal_df = traversal_df.withColumn("node", tree.winner(col("node")))
    return unpack_row(traversal_df, **{name: col("node")})


def assign_slots(df: DataFrame, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """Add `slot`, a zero-based row number within each shard from `assign_shards`, ordered by the hash of `key`.

    A single distributed sort numbers all shards, so no shard has to fit in one task. Ties on the key are broken by
    a hash of the whole row, and duplicate rows get consecutive slots.
    """
    keyed_df = df.select(shard, xxhash64(key), row_hash(df), pack_row()).toDF(
        "shard", "key", "tie", "row"
    )
    numbered_df = add_row_number(keyed_df, ["shard", "key", "tie"], "number")
    # Safe to broadcast: there is one row per shard, regardless of the data size.
    shard_offsets = broadcast(
        numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    )
    return unpack_row(
        numbered_df.join(shard_offsets, "shard"), slot=col("number") - col("first")
    )


class _ShardTree:
    """A layout encoded as a literal lookup table, with expressions that traverse it using a row's `key` and `delays`.

    The root is node 0, followed by the regions and racks. A leaf's node id is its shard number.
    """

    def __init__(self, layout: Sequence[Shard]):
        if not any(shard.is_open for shard in layout):
            raise ValueError("at least one shard must be open")
        if len({shard.number for shard in layout}) < len(layout):
            raise ValueError("shards must have different numbers")
        if not all(0 < shard.weight < math.inf for shard in layout):
            raise ValueError(
                "weights must be positive; close a shard to give it no rows"
            )
        self._below: dict[tuple, list[Shard]] = defaultdict(list)
        for shard in layout:
            for depth in range(_LEVELS + 1):
                self._below[(shard.region, shard.rack, shard.number)[:depth]].append(
                    shard
                )
        self._inner = {
            path: node
            for node, path in enumerate(
                path for path in self._below if len(path) < _LEVELS
            )
        }
        children: list[list[dict]] = [[] for _ in self._inner]
        for path, shards in self._below.items():
            if path:
                children[self._inner[path[:-1]]].append(
                    {
                        "node": self._inner.get(path, path[-1]),
                        "name": json.dumps(path),
                        "weight": math.fsum(shard.weight for shard in shards),
                        "any_open": any(shard.is_open for shard in shards),
                        "all_open": all(shard.is_open for shard in shards),
                    }
                )
        self._children = from_json(
            lit(json.dumps(children)), f"array<array<{_CHILD_TYPE}>>"
        )

    def partly_open(self, depth: int) -> list[int]:
        """Return the nodes at `depth` that contain both open and reserved shards."""
        return [
            node
            for path, node in self._inner.items()
            if len(path) == depth
            and len({shard.is_open for shard in self._below[path]}) == 2
        ]

    def delay(self, node: Column) -> Column:
        """Return the earliest arrival time among the open shards under `node` minus that among all its shards."""
        children = self._children[node]
        return array_min(transform(children, _arrival_time)) - array_min(
            transform(children, _exponential_draw)
        )

    def winner(self, node: Column) -> Column:
        """Return the child of `node` with the earliest arrival time for the row."""
        arrivals = transform(
            self._children[node],
            lambda child: struct(_arrival_time(child), child["node"].alias("node")),
        )
        return array_min(arrivals)["node"]


def _exponential_draw(child: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64("key", child["name"]), 12) + 0.5) / 2**52
    return -log(uniform) / child["weight"]


def _arrival_time(child: Column) -> Column:
    delay = (
        when(child["all_open"], 0.0)
        .when(child["any_open"], col("delays")[child["node"]])
        .otherwise(math.inf)
    )
    return _exponential_draw(child) + delay
