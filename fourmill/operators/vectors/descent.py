"""Approximate k-NN graph of high-dimensional vectors using NN-Descent (Dong, Charikar and Li).

Randomised trees initialise each vector's neighbour list. A neighbour's neighbour is likely to be a
neighbour, so later rounds compare the vectors within each neighbourhood pairwise. The per-vector
cost of a round is independent of table size, and the number of rounds is at most logarithmic.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, expr, lit

from fourmill.operators.arrays import to_matrix
from fourmill.operators.ranking import nearest_k_per_group
from fourmill.operators.sampling import hash_sample
from fourmill.operators.skew import Measured, join_lookup, materialize_and_measure
from fourmill.operators.vectors.blocks import DOT_PRODUCT_TOLERANCE, distances
from fourmill.operators.vectors.grid import GridIndex
from fourmill.operators.vectors.neighbours import NeighbourIndex
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import checkpoint_with_metrics, materialize, release

register_module_by_value(__name__)

log = logging.getLogger(__name__)

RECALL_SAMPLE_SIZE = 256

# Limits how many copies of the table exist at once.
_TREES_PER_ROUND = 3

# Descent has stalled when a round updates less than this fraction of the neighbour list entries.
# The list length then doubles, up to this multiple of k, and new trees escape the local optimum.
_STALL_THRESHOLD = 0.05
_MAX_LIST_LENGTH_FACTOR = 4

_PAIR_BATCH_SIZE = 100_000
_LINKS_SCHEMA = "id bigint, neighbour_id bigint, distance double"


@dataclass(frozen=True)
class RoundStats:
    """Cost and quality metrics for one round of ``trees``, ``descent`` or ``exact`` search.

    For trees, ``pairs`` assumes full cells. ``renewed`` counts new neighbour list entries, and
    ``coverage`` is the fraction of sampled distances within tolerance after the round.
    """

    kind: str
    pairs: int
    renewed: int
    coverage: float


def approximate_neighbours(
    vectors: DataFrame,
    k: int = 15,
    max_distance_ratio: float = 1.1,
    target_coverage: float = 0.96,
    cell_size: int = 2048,
    rounds: list[RoundStats] | None = None,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of every vector, excluding the vector itself.

    After each round, the neighbour lists are evaluated against an exact search on a small sample.
    The search stops once a ``target_coverage`` fraction of the distances is within
    ``max_distance_ratio`` times the true distance at the same rank. It falls back to exact search
    if the round limit is reached or the total cost reaches that of exact search. Each approximate
    round is logged, and all rounds are appended to ``rounds`` if provided.
    Output columns: ``id, place, neighbour_id, distance``.
    """
    rounds = [] if rounds is None else rounds
    vectors = materialize_and_measure(
        vectors.selectExpr("bigint(id) AS id", "features"), materialize
    )
    exact_index = GridIndex(
        vectors.frame.withColumnRenamed("id", "neighbour_id"), k + 1
    )
    neighbours = None
    if vectors.rows > cell_size:
        ground_truth = _top_k_excluding_self(
            exact_index.search(hash_sample(vectors, RECALL_SAMPLE_SIZE, "id")), k
        )
        thresholds = ground_truth.select(
            "id", "place", (col("distance") * max_distance_ratio).alias("limit")
        )
        neighbours = _refine_neighbours(
            vectors,
            materialize_and_measure(thresholds),
            k,
            target_coverage,
            cell_size,
            rounds,
        )
    if neighbours is None:
        neighbours = _top_k_excluding_self(exact_index.search(vectors.frame), k)
        rounds.append(
            RoundStats("exact", exact_index.work["distances"], vectors.rows * k, 1.0)
        )
    release(vectors.frame, exact_index.points)
    return neighbours.where(f"place <= {k}").select(
        "id", "place", "neighbour_id", "distance"
    )


def _refine_neighbours(
    vectors: Measured,
    thresholds: Measured,
    k: int,
    target_coverage: float,
    cell_size: int,
    rounds: list[RoundStats],
) -> DataFrame | None:
    """Refine neighbour lists until they meet a ``target_coverage`` fraction of ``thresholds``.

    Returns None if the round or comparison budget runs out first.
    """
    n = vectors.rows
    length = k
    use_trees = True
    neighbours = None
    total_pairs = 0
    for seed in range(2 * n.bit_length()):
        pairs = vectors.frame.sparkSession.sparkContext.accumulator(0)
        previous = neighbours
        if use_trees:
            candidates = _candidates_from_trees(vectors.frame, length, cell_size, seed)
            pairs.add(_TREES_PER_ROUND * n * cell_size)
        else:
            candidates = _candidates_from_neighbourhoods(
                vectors, neighbours, length, pairs
            )
        merged = _merged(neighbours, candidates, length)
        neighbours, metrics = checkpoint_with_metrics(
            merged, materialize, n=count_if("fresh")
        )
        release(*filter(None, [previous]))
        eval_sample = neighbours.join(broadcast(thresholds.frame), ["id", "place"])
        coverage = eval_sample.where("distance <= limit").count() / thresholds.rows
        rounds.append(
            RoundStats(
                "trees" if use_trees else "descent", pairs.value, metrics["n"], coverage
            )
        )
        log.info("%s", rounds[-1])
        if coverage >= target_coverage:
            return neighbours
        total_pairs += pairs.value
        if total_pairs >= n * n:
            break
        use_trees = not use_trees and metrics["n"] < _STALL_THRESHOLD * n * length
        length = min(2 * length, _MAX_LIST_LENGTH_FACTOR * k) if use_trees else length
    release(neighbours)
    return None


def _top_k_excluding_self(edges: DataFrame, k: int) -> DataFrame:
    non_self_edges = edges.where("id != neighbour_id")
    return nearest_k_per_group(non_self_edges, ["id"], "distance", ["neighbour_id"], k)


def _merged(
    neighbours: DataFrame | None, candidates: DataFrame, length: int
) -> DataFrame:
    """Merge in candidates, keeping the nearest ``length`` per id and flagging new ones ``fresh``."""
    edges = candidates.selectExpr("id", "neighbour_id", "distance", "true AS fresh")
    if neighbours is not None:
        edges = edges.union(
            neighbours.selectExpr("id", "neighbour_id", "distance", "false")
        )
    grouped = edges.repartition("id").groupBy("id", "neighbour_id", "distance")
    return _top_k_excluding_self(grouped.agg(F.min("fresh").alias("fresh")), length)


def _candidates_from_trees(
    vectors: DataFrame, length: int, cell_size: int, seed: int
) -> DataFrame:
    replicated = vectors.withColumn(
        "space", explode(lit(list(range(_TREES_PER_ROUND))))
    )
    points = replicated.withColumnRenamed("id", "neighbour_id")
    return NeighbourIndex(
        points, length + 1, spaces=_TREES_PER_ROUND, cell_size=cell_size, seed=seed
    ).search_own_cell(replicated)


def _candidates_from_neighbourhoods(
    vectors: Measured, neighbours: DataFrame, length: int, pairs: Accumulator
) -> DataFrame:
    """Find edges within each neighbourhood that are shorter than their source's longest edge.

    A neighbourhood is a vector's neighbours plus its nearest reverse neighbours, so it stays small
    even for hubs. Neighbourhoods with no ``fresh`` member yield no new candidates and are skipped.
    """
    forward_edges = neighbours.select("id", "neighbour_id", "distance", "fresh")
    reverse_edges = _top_k_excluding_self(
        forward_edges.toDF("neighbour_id", "id", "distance", "fresh"), length
    )
    members = (
        forward_edges.unionByName(reverse_edges.drop("place"))
        .repartition("id")
        .groupBy(expr("id AS centre"), expr("neighbour_id AS id"))
        .agg(F.max("fresh").alias("fresh"))
        .withColumn("is_live", expr("max(fresh) OVER (PARTITION BY centre)"))
        .where("is_live")
    )
    radii = neighbours.where(f"place = {length}").selectExpr("id", "distance AS radius")
    vectors_with_radius = vectors.frame.join(radii, "id", "left")
    member_struct = (
        "struct(id, fresh, coalesce(radius, double('inf')) AS radius, features)"
    )
    return (
        join_lookup(materialize_and_measure(members).frame, vectors_with_radius, "id")
        .repartition("centre")
        .groupBy("centre")
        .agg(expr(f"collect_list({member_struct}) AS members"))
        .mapInArrow(partial(_compare_members, length, pairs), _LINKS_SCHEMA)
    )


def _compare_members(
    length: int, pairs: Accumulator, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, _PAIR_BATCH_SIZE // (2 * length) ** 2)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            groups = batch["members"].slice(start, chunk_size)
            *columns, features = groups.flatten().flatten()
            ids, is_new, radii = (
                column.to_numpy(zero_copy_only=False) for column in columns
            )
            vectors = to_matrix(features).astype(float)
            sizes = groups.value_lengths().to_numpy()
            # Pad shorter groups with their last member, then mask out the padding.
            offsets = np.arange(sizes.max())
            row_idx = (np.cumsum(sizes) - sizes)[:, None] + np.minimum(
                offsets, sizes[:, None] - 1
            )
            is_valid = offsets < sizes[:, None]
            pair_mask = (
                is_valid[:, None] & is_valid[..., None] & (offsets != offsets[:, None])
            )
            pair_mask &= is_new[row_idx][:, None] | is_new[row_idx][..., None]
            pairs.add(int(pair_mask.sum()) // 2)
            group_idx, src, dst = np.nonzero(
                pair_mask & _may_be_within_radius(vectors[row_idx], radii[row_idx])
            )
            src = row_idx[group_idx, src]
            dst = row_idx[group_idx, dst]
            dists = distances(vectors[src], vectors[dst])
            edges = pa.record_batch(
                {"id": ids[src], "neighbour_id": ids[dst], "distance": dists}
            )
            yield edges.filter(dists < radii[src])


def _may_be_within_radius(groups: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return a per-group mask of pairs whose second member may be within the first's radius."""
    centred = groups - groups[:, :1]
    dot_products = centred @ centred.transpose(0, 2, 1)
    sq_norms = dot_products.diagonal(axis1=1, axis2=2) * (1 - DOT_PRODUCT_TOLERANCE)
    lower_bounds = np.maximum(
        sq_norms[:, None] + sq_norms[..., None] - 2 * dot_products, 0
    )
    return lower_bounds < radii[..., None] ** 2
