"""Spatial partitioning of points, which turns a distance join into an equi-join on cells."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from fourmill.operators.arrays import lists_by_row, to_matrix
from fourmill.operators.vectors.kdtree import KdTree
from fourmill.settings import POINTS_PER_CELL, estimate_partitions
from fourmill.sources.scratch import checkpoint_with_metrics

# Caps the sample used to choose the splitting planes, and therefore the number of cells.
MAX_SAMPLED_VALUES = 16_000_000

_SAMPLES_PER_CELL = 64
_MIN_SHARD_SIZE = 256
_HASH_RANGE = 1 << 40


class Cells:
    """Points checkpointed and partitioned by ``features`` into cells with similar row counts.

    Every row has a ``space``, a small integer from 0 to ``spaces - 1``. Each space is partitioned
    separately, so several independent searches can share one distributed pass.
    The splitting planes come from a bounded sample, so with billions of points the cells exceed
    their target size and are subdivided within each task.
    """

    def __init__(
        self,
        points: DataFrame,
        spaces: int = 1,
        min_points: int = 1,
        cell_size: int | None = None,
        seed: int = 0,
    ):
        points, metrics = checkpoint_with_metrics(
            points, count=count("*"), values=expr("coalesce(sum(size(features)), 0)")
        )
        cell_size = cell_size or POINTS_PER_CELL.of(points.sparkSession)
        samples_per_cell = max(min(_SAMPLES_PER_CELL, cell_size), 2 * min_points)
        fraction = min(
            samples_per_cell / cell_size, MAX_SAMPLED_VALUES / max(metrics["values"], 1)
        )
        samples = [np.empty((0, 0))] * spaces
        if metrics["count"] > cell_size:
            samples = _sample_features(points, fraction, spaces)
        self.tree = KdTree(samples, samples_per_cell, min_points, seed)
        self.wanted_size = cell_size
        self.actual_size = int(samples_per_cell / fraction)
        self.has_borders = self.tree.has_cuts
        self.points = self.locate(points)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add a ``cell`` column identifying the cell that contains each row's features."""
        if not self.has_borders:
            return df.withColumn("cell", col("space"))
        tree = self.tree

        @arrow_udf("int")
        def find_cell(features: pa.Array, space: pa.Array) -> pa.Array:
            return pa.array(tree.leaves(to_matrix(features), space.to_numpy()))

        return df.withColumn(
            "cell", find_cell.asNondeterministic()("features", "space")
        )

    def within(self, df: DataFrame, radius: float) -> DataFrame:
        """Explode each row into one row per ``cell`` within ``radius`` of its features."""
        tree = self.tree

        @arrow_udf("array<int>")
        def find_nearby_cells(features: pa.Array, space: pa.Array) -> pa.Array:
            radii = np.full(len(space), radius)
            row_idx, cells = tree.touched(to_matrix(features), radii, space.to_numpy())
            return lists_by_row(row_idx, cells, len(space))

        return df.withColumn("cell", explode(find_nearby_cells("features", "space")))

    def match(
        self,
        probes: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``func(probes, points)`` to each ``cell`` referenced by at least one probe.

        To handle skew, a cell with many probes (such as many identical queries) is split into
        shards, and its points are replicated to each shard.
        """
        spark = probes.sparkSession
        # Safe to collect: one row per cell, and the sample cap limits the number of cells.
        probes_per_cell = probes.groupBy("cell").count().toArrow()
        counts = probes_per_cell["count"].to_numpy()
        probes_per_core = counts.sum() // spark.sparkContext.defaultParallelism
        max_shard_size = max(POINTS_PER_CELL.of(spark), self.actual_size)
        shard_counts = -(
            -counts // min(max_shard_size, max(probes_per_core, _MIN_SHARD_SIZE))
        )
        # Number shards consecutively across cells so they are assigned to tasks round-robin.
        shard_layout = {
            "cell": probes_per_cell["cell"],
            "_first": np.cumsum(shard_counts) - shard_counts,
            "_shards": shard_counts,
        }
        num_partitions = estimate_partitions(spark, int(shard_counts.sum()), 1)

        def group_by_shard(df: DataFrame, offset_expr: str) -> GroupedData:
            if len(self.tree.axis) > 1:
                with_layout = df.join(
                    broadcast(spark.createDataFrame(pa.table(shard_layout))), "cell"
                )
            else:
                with_layout = df.selectExpr(
                    "*", "0 AS _first", f"{max(shard_counts.sum(), 1)} AS _shards"
                )
            with_layout = with_layout.withColumn("_offset", expr(offset_expr))
            sharded = with_layout.selectExpr(
                *df.columns, "int(_first + _offset) AS shard"
            )
            # toDF assigns new attribute IDs, avoiding ambiguity when both sides share lineage.
            return (
                sharded.toDF(*sharded.columns)
                .repartitionById(num_partitions, "shard")
                .groupBy("shard")
            )

        sharded_probes = group_by_shard(
            probes, "pmod(hash(id, features, spark_partition_id()), _shards)"
        )
        replicated_points = group_by_shard(
            self.points, "explode(sequence(0, _shards - 1))"
        )
        return sharded_probes.cogroup(replicated_points).applyInArrow(func, schema)


def _sample_features(
    points: DataFrame, fraction: float, spaces: int
) -> list[np.ndarray]:
    """Sample feature vectors from each space, independently of row order and partitioning."""
    row_hash = pmod(xxhash64(*points.columns), lit(_HASH_RANGE)).alias("dice")
    sampled = points.select("space", "features", row_hash).where(
        f"dice < {int(fraction * _HASH_RANGE)}"
    )
    table = sampled.toArrow().sort_by("dice")
    features = to_matrix(table["features"])
    space = table["space"].to_numpy()
    return [features[space == space_id] for space_id in range(spaces)]
