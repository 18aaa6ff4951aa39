"""Exact co-occurrence counts: the number of groups that two items share.

Pair generation is quadratic in group size, so skew is handled in two ways. First, every group is
split into blocks of bounded size, and a task only pairs two blocks at a time. Second, heavy groups,
however many there are, skip pair generation: each item has a mask listing its heavy groups, and the
intersection of two masks gives the number of heavy groups a pair shares.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from fourmill.operators.lists import sorted_chunks
from fourmill.operators.skew import Measured, join_lookup, materialize_and_measure
from fourmill.settings import (
    MEMBERS_PER_BLOCK,
    estimate_partitions,
    get_shuffle_partitions,
)
from fourmill.sources.scratch import checkpoint_with_metrics

_PAIRS_PER_PARTITION = 50_000


@dataclass(frozen=True)
class Groups:
    """Groups of distinct items, stored as ``group, chunk_no, members, weight``.

    Members are sorted in ascending order within and across a group's blocks. ``weight`` is the
    number of identical groups that a group represents.
    """

    blocks: DataFrame
    has_large: bool
    pairs_in_blocks: int

    @classmethod
    def from_blocks(cls, blocks: DataFrame) -> "Groups":
        """Build groups by checkpointing blocks that are already split and sorted."""
        checkpointed, metrics = checkpoint_with_metrics(
            blocks,
            chunks=F.max("chunk_no"),
            pairs=expr("sum(pow(size(members), 2) / 2)"),
        )
        return cls(
            checkpointed, (metrics["chunks"] or 1) > 1, int(metrics["pairs"] or 0)
        )

    @classmethod
    def from_rows(
        cls, df: DataFrame, group_col: str, item_col: Column | str
    ) -> "Groups":
        """Build groups from one row per member. The input must already be deduplicated."""
        members = df.select(group_col, item_col).toDF("group", "item")
        block_size = MEMBERS_PER_BLOCK.of(df.sparkSession)
        blocks = sorted_chunks(members, "group", "item", "members", block_size)
        return cls.from_blocks(blocks.selectExpr("*", "1L AS weight"))

    @classmethod
    def from_arrays(cls, df: DataFrame, items_col: Column | str) -> "Groups":
        """Build groups from an array column, merging identical sets into one weighted group."""
        block_size = MEMBERS_PER_BLOCK.of(df.sparkSession)
        blocks = (
            df.groupBy(sort_array(array_distinct(items_col)).alias("items"))
            .agg(count("*").alias("weight"))
            .withColumn("group", monotonically_increasing_id())
            .selectExpr(
                "*", f"posexplode(sequence(1, greatest(size(items), 1), {block_size}))"
            )
            .selectExpr(
                "group",
                "pos + 1 AS chunk_no",
                f"slice(items, col, {block_size}) AS members",
                "weight",
            )
            .where("size(members) > 0")
        )
        return cls.from_blocks(blocks)

    def total_weight(self) -> int:
        """Return the weighted count of non-empty groups."""
        return self.blocks.where("chunk_no = 1").agg(F.sum("weight")).first()[0] or 0

    def item_counts(self) -> DataFrame:
        """Count the groups that each item belongs to, returning ``item, group_count``."""
        return (
            self.memberships().groupBy("item").agg(F.sum("weight").alias("group_count"))
        )

    def memberships(self) -> DataFrame:
        """Explode the blocks into one row per member: ``group, chunk_no, weight, item``."""
        return self.blocks.selectExpr(
            "group", "chunk_no", "weight", "explode(members) AS item"
        )

    def heavy(self) -> Measured:
        """Return ``group, number`` for multi-block groups that are too large for pair generation.

        Given n total memberships, a heavy group has more than sqrt(n) members. This bounds both
        the number of heavy groups and the number of pairs per member in the remaining groups.
        """
        total = self.blocks.agg(F.sum(size("members"))).first()[0]
        sizes = self.blocks.groupBy("group").agg(
            expr("sum(size(members)) AS size"), expr("count(*) AS blocks")
        )
        heavy_groups = sizes.where(f"blocks > 1 AND size > {math.isqrt(total)}")
        return materialize_and_measure(
            heavy_groups.selectExpr("group", "monotonically_increasing_id() AS number")
        )

    def pairs(self) -> DataFrame:
        """Generate ``group, weight, a, b`` for members a < b, to be aggregated directly."""
        spark = self.blocks.sparkSession
        num_partitions = estimate_partitions(
            spark, self.pairs_in_blocks, _PAIRS_PER_PARTITION
        )
        intra_block_pairs = (
            self.blocks.where("size(members) > 1")
            .repartition(num_partitions, "group", "chunk_no")
            .selectExpr("*", "posexplode(members) AS (pos, a)")
            .selectExpr(
                "group",
                "weight",
                "a",
                "explode(slice(members, pos + 2, size(members))) b",
            )
        )
        if not self.has_large:
            return intra_block_pairs
        left = self.blocks.selectExpr(
            "group", "weight", "chunk_no AS no_a", "members AS side_a"
        )
        right = self.blocks.where("chunk_no > 1").selectExpr(
            "group", "chunk_no AS no_b", "members AS side_b"
        )
        tiles = left.join(
            right.withColumn("no_a", expr("explode(sequence(1, no_b - 1))")),
            ["group", "no_a"],
        )
        return intra_block_pairs.unionByName(
            _expand_tile_pairs(tiles, "group", "weight")
        )


def _expand_tile_pairs(tiles: DataFrame, *keep_cols: str) -> DataFrame:
    """Repartition tiles across all tasks, then explode each into ``side_a`` x ``side_b`` pairs."""
    return (
        tiles.repartition(
            get_shuffle_partitions(tiles.sparkSession), *keep_cols, "no_a", "no_b"
        )
        .selectExpr(*keep_cols, "explode(side_a) AS a", "side_b")
        .selectExpr(*keep_cols, "a", "explode(side_b) AS b")
    )


def count_shared_groups(
    groups: Groups, min_shared: int = 1, best: int | None = None
) -> DataFrame:
    """Return ``a, b, shared`` for item pairs a < b that share at least ``min_shared`` groups.

    Set ``best`` to k if only each item's top k neighbours are needed, ranked by ``shared``
    descending and then by item ascending. Pairs provably outside both items' top k may be pruned.
    """
    heavy_groups = groups.heavy() if groups.has_large else None
    if heavy_groups is None or not heavy_groups.rows:
        counts = groups.pairs().groupBy("a", "b").agg(F.sum("weight").alias("shared"))
        return counts.where(col("shared") >= min_shared)
    masks = _HeavyGroupMasks(groups, heavy_groups)
    light_pairs = masks.pairs_met_elsewhere().where(col("shared") >= min_shared)
    heavy_pairs = masks.pairs_implied(min_shared, best)
    return (
        light_pairs.unionByName(heavy_pairs)
        .groupBy("a", "b")
        .agg(F.max("shared").alias("shared"))
    )


def _mask_group_count(mask_expr: str) -> Column:
    """Count the groups in a mask by summing the weights of its entries."""
    return expr(f"aggregate({mask_expr}, 0L, (total, entry) -> total + entry.weight)")


class _HeavyGroupMasks:
    """Heavy-group memberships, stored as one sorted array (mask) per item."""

    def __init__(self, groups: Groups, heavy_groups: Measured):
        members = join_lookup(groups.memberships(), heavy_groups, "group", "left")
        self._other_members = members.where("number IS NULL").drop("number")
        mask = expr("sort_array(collect_list(struct(number, weight))) AS mask")
        self._masks = materialize_and_measure(
            members.where("number IS NOT NULL").groupBy("item").agg(mask)
        )

    def pairs_met_elsewhere(self) -> DataFrame:
        """Return total co-occurrence counts for pairs that share at least one non-heavy group."""
        blocks = (
            join_lookup(self._other_members, self._masks, "item", "left")
            .groupBy("group", "chunk_no", "weight")
            .agg(expr("sort_array(collect_list(struct(item, mask))) AS members"))
        )
        heavy_count = coalesce(
            _mask_group_count("array_intersect(a.mask, b.mask)"), lit(0)
        ).alias("masked")
        return (
            Groups.from_blocks(blocks)
            .pairs()
            .groupBy(expr("a.item AS a"), expr("b.item AS b"), heavy_count)
            .agg(F.sum("weight").alias("met"))
            .selectExpr("a", "b", "met + masked AS shared")
        )

    def pairs_implied(self, min_shared: int, best: int | None) -> DataFrame:
        """Return pairs sharing at least ``min_shared`` heavy groups, counting only those groups.

        Items with identical masks are interchangeable, so the join is on masks instead of items.
        Only the ``best + 1`` smallest items per mask can be among any item's top neighbours.
        """
        items = self._masks.frame.where(_mask_group_count("mask") >= min_shared)
        block_size = max(MEMBERS_PER_BLOCK.of(items.sparkSession), (best or 0) + 1)
        blocks = sorted_chunks(items, "mask", "item", "members", block_size)
        side_a = blocks.toDF("mask_a", "no_a", "side_a")
        side_b = blocks.toDF("mask_b", "no_b", "side_b")
        if best is not None:
            side_b = side_b.where("no_b = 1").withColumn(
                "side_b", F.slice("side_b", 1, best + 1)
            )
        mask_pairs = self._overlapping(items.select("mask").distinct())
        tiles = (
            mask_pairs.withColumn(
                "shared", _mask_group_count("array_intersect(mask_a, mask_b)")
            )
            .where(col("shared") >= min_shared)
            .join(side_a, "mask_a")
            .join(side_b, "mask_b")
        )
        return (
            _expand_tile_pairs(tiles, "mask_a", "mask_b", "shared")
            .where("a < b" if best is None else "a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "shared")
        )

    @staticmethod
    def _overlapping(masks: DataFrame) -> DataFrame:
        """Return ``mask_a, mask_b`` for overlapping masks, in both orders and with self-pairs.

        Pairs are deduplicated by keeping only the match from their lowest-numbered common group.
        """
        by_group = masks.selectExpr("mask", "explode(mask.number) AS number")
        mask_pairs = Groups.from_rows(by_group, "number", "mask").pairs()
        both_orders = (
            "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (mask_a, mask_b)"
        )
        unique_pairs = mask_pairs.where(
            "array_min(array_intersect(a.number, b.number)) = group"
        )
        return unique_pairs.selectExpr(both_orders).union(masks.select("mask", "mask"))
