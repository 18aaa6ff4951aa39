"""Density-based clustering (DBSCAN), with the radius estimated from the data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from fourmill.operators.arrays import positions_by_value, to_matrix
from fourmill.operators.graph.islands import label_connected_components
from fourmill.operators.lists import sorted_positions
from fourmill.operators.skew import join_lookup, materialize_and_measure
from fourmill.operators.vectors.blocks import Block, distances
from fourmill.operators.vectors.cells import Cells
from fourmill.operators.vectors.neighbours import NeighbourIndex
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import checkpoint

register_module_by_value(__name__)

_PROBE_BATCH_SIZE = 2048


def density_clusters(samples: DataFrame, k: int = 15) -> DataFrame:
    """Cluster samples with DBSCAN, returning ``id, cluster_id, core`` for each.

    The radius is the median k-distance (the distance to the k-th nearest other sample). Samples
    whose k-distance is within the radius are core points. Core points within the radius of each
    other share a cluster, identified by its smallest core id. Any other sample is assigned to its
    nearest core point within the radius (smallest id on a tie), or is noise with a null cluster.
    The result is empty if there are at most ``k`` samples.
    """
    samples = checkpoint(samples.select("id", "features"))
    # Search for k + 1, since a sample's nearest neighbour is itself or a duplicate.
    neighbours = NeighbourIndex(
        samples.withColumnRenamed("id", "neighbour_id"), k + 1
    ).search(samples)
    k_distances = materialize_and_measure(
        neighbours.where(f"place = {k + 1}").selectExpr("id", "0 AS all", "distance")
    )
    ranked = sorted_positions(k_distances.frame, "all", "distance")
    median = ranked.where(col("position") == (k_distances.rows - 1) // 2).first()
    radius = median.distance if median else 0.0
    core_flags = k_distances.frame.select(
        "id", (col("distance") <= radius).alias("core")
    )
    samples = checkpoint(samples.join(core_flags, "id"))
    core_points = checkpoint(
        samples.where("core").groupBy("features").agg(F.min("id").alias("id"))
    )
    nearest_core = NeighbourIndex(_cluster_core_points(core_points, radius), 1).search(
        samples
    )
    cluster_id = when(col("distance") <= radius, col("cluster_id"))
    return nearest_core.select("id", cluster_id.alias("cluster_id"), "core")


def _cluster_core_points(core_points: DataFrame, radius: float) -> DataFrame:
    """Group distinct core points into connected components, linking those within ``radius``.

    Output columns: ``neighbour_id, features, cluster_id``.
    """
    points = core_points.withColumn("space", lit(0))
    cells = Cells(points)
    schema = StructType.fromDDL("src bigint, dst bigint")
    edges = cells.match(
        cells.within(points, radius),
        lambda a, b: _build_spanning_forest(a, b, radius),
        schema,
    )
    edges = materialize_and_measure(edges)
    labelled = core_points.join(
        label_connected_components(edges.frame, edges.rows), "id", "left"
    )
    labelled = checkpoint(labelled.withColumn("component", coalesce("component", "id")))
    cluster_ids = labelled.groupBy("component").agg(F.min("id").alias("cluster_id"))
    clustered = join_lookup(labelled, cluster_ids, "component")
    return clustered.selectExpr("id AS neighbour_id", "features", "cluster_id")


def _build_spanning_forest(
    probes: pa.Table, points: pa.Table, radius: float
) -> pa.Table:
    """Build a spanning forest of a cell's pairs within ``radius`` (at most one edge per point)."""
    if not probes.num_rows or not points.num_rows:
        return pa.table({})
    block = Block(to_matrix(points["features"]))
    queries = to_matrix(probes["features"])
    ids = np.concatenate([points["id"].to_numpy(), probes["id"].to_numpy()])
    parents = np.arange(len(ids))
    for start in range(0, len(queries), _PROBE_BATCH_SIZE):
        batch = queries[start : start + _PROBE_BATCH_SIZE]
        query_idx, leaves = block.tree.touched(batch, np.full(len(batch), radius))
        for leaf, positions in positions_by_value(leaves):
            leaf_query_idx = query_idx[positions]
            point_idx = block.members[leaf]
            i, j = np.nonzero(
                distances(batch[leaf_query_idx, None], block.points[None, point_idx])
                <= radius
            )
            parents = _union_roots(
                parents, points.num_rows + start + leaf_query_idx[i], point_idx[j]
            )
    return pa.table({"src": ids, "dst": ids[parents]})


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
