"""Tiled pair generation: distributes work that is quadratic in group size across the cluster as pairs of tiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    pmod,
    when,
    xxhash64,
)

from cupel.operators.joins import lookup_join
from cupel.operators.shaping import repartition_for_fanout
from cupel.sources.scratch import materialize


def assign_tiles(
    df: DataFrame, group_col: str, member_col: str, tile_size: int
) -> DataFrame:
    """Hash each group into tiles of about `tile_size` distinct members, adding `tiles` (count) and `tile` (index)."""
    large_groups = (
        df.groupBy(group_col)
        .agg(ceil(count("*") / tile_size).cast("int").alias("tiles"))
        .filter("tiles > 1")
    )
    with_tile_counts = lookup_join(df, materialize(large_groups), group_col).fillna(
        {"tiles": 1}
    )
    return with_tile_counts.withColumn(
        "tile", pmod(xxhash64(member_col), "tiles").cast("int")
    )


def expand_member_pairs(
    group_pairs: DataFrame, members: DataFrame, tile_size: int = 128
) -> DataFrame:
    """Expand each (`group_a`, `group_b`) pair into all member pairs `a` < `b`, with one member from each group.

    `members` must have distinct (`group`, `member`) rows. A group may be paired with itself. Pairs are generated
    from two tiles at a time, and the tile pairs are distributed evenly, so large groups don't cause skew.
    """
    pairs = materialize(group_pairs)
    paired_groups = materialize(
        pairs.select(explode(array("group_a", "group_b")).alias("group")).distinct()
    )
    tiled_members = assign_tiles(
        materialize(lookup_join(members, paired_groups, "group", "inner")),
        "group",
        "member",
        tile_size,
    )
    tiles = materialize(
        tiled_members.groupBy("group", "tile").agg(
            collect_list("member").alias("members")
        )
    )
    tile_ids = tiles.groupBy("group").agg(collect_list("tile"))

    side_columns = [
        [f"group_{side}", f"tile_{side}", f"members_{side}"] for side in "ab"
    ]
    for group_col, tile_col, _ in side_columns:
        pairs = pairs.join(tile_ids.toDF(group_col, tile_col), group_col)
    for group_col, tile_col, members_col in side_columns:
        exploded = repartition_for_fanout(
            pairs.withColumn(tile_col, explode(tile_col)), group_col, tile_col
        )
        pairs = exploded.join(
            tiles.toDF(group_col, tile_col, members_col), [group_col, tile_col]
        )

    is_same_tile = expr("group_a = group_b AND tile_a = tile_b")
    return (
        repartition_for_fanout(
            pairs.filter("group_a <> group_b OR tile_a <= tile_b"),
            "group_a",
            "group_b",
            "tile_a",
            "tile_b",
        )
        .withColumn("a", explode("members_a"))
        .withColumn("b", explode("members_b"))
        .filter(when(is_same_tile, col("a") < col("b")).otherwise(col("a") != col("b")))
        .select(
            *group_pairs.columns,
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
        )
    )
