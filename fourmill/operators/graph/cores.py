"""Distributed k-core decomposition by iteratively lowering each page's core number estimate.

Estimates start at the degree. They have converged once every page with estimate k has at least k
neighbours with an estimate of k or more (Montresor, De Pellegrini and Miorandi). The graph is
partitioned into regions. Each task peels its regions to that fixed point, holding the estimates of
external neighbours constant, and is rerun only if one of those drops enough to affect the result.

No estimate can drop below the lowest update that is still propagating. The k-shells up to that
level are therefore final and are pruned, so later passes read only the unresolved subgraph.

A graph too large for one task goes through ``sweep_cores`` first, and only the unresolved shells
are peeled.
"""

import logging
from collections import Counter
from dataclasses import replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from fourmill.operators.graph.islands import label_connected_components
from fourmill.operators.graph.model import Graph, both_directions, join_ends
from fourmill.operators.graph.regions import partition_into_regions
from fourmill.operators.graph.sweeps import sweep_cores
from fourmill.operators.skew import (
    Measured,
    join_lookup,
    join_lookups,
    materialize_and_measure,
)
from fourmill.settings import ROWS_PER_TASK
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import materialize, release
from fourmill.sources.tables import create_local_df

register_module_by_value(__name__)

log = logging.getLogger(__name__)

# Chains spanning many regions are collapsed after this pass, and whenever the pass count doubles.
_FIRST_COLLAPSE = 16

# Prune and rematerialize the edges once this fraction of the remaining pages is final.
_PRUNE_FRACTION = 1 / 3

# Sentinel page ID for all finalized pages above the unresolved shells. It has no partition.
_ABOVE_SENTINEL = -1


def core_numbers(links: DataFrame, metrics: Counter | None = None) -> DataFrame:
    """Return ``page, core_no``: the largest k for which the page belongs to the k-core.

    ``metrics`` is updated with the number of sweeps, partitions (``pieces``), passes, partition
    runs (``peeled``) and pages pruned early (``shed``).
    """
    metrics = Counter() if metrics is None else metrics
    graph = Graph.from_links(links)
    if 2 * graph.edge_count > ROWS_PER_TASK.of(links.sparkSession):
        cores = _sweep_and_peel(graph, metrics)
    else:
        edges = materialize_and_measure(
            both_directions(graph.edges).distinct(), materialize
        )
        degrees = edges.frame.groupBy(expr("src AS id")).agg(F.count("*").alias("core"))
        cores = _peel_by_region(edges, degrees, 0, metrics)
    log.info("found the cores: %s", dict(metrics))
    pages = graph.pages.frame.join(cores, "id", "left")
    return pages.selectExpr("page", "int(coalesce(core, 0)) AS core_no")


def _sweep_and_peel(graph: Graph, metrics: Counter) -> DataFrame:
    sweep_result = sweep_cores(graph)
    metrics.update(sweeps=sweep_result.sweeps, shed=sweep_result.final_pages)
    if sweep_result.final_pages == graph.pages.rows:
        return sweep_result.frame
    is_unresolved = col("core").between(sweep_result.floor + 1, sweep_result.ceiling)
    estimates = materialize_and_measure(sweep_result.frame.where(is_unresolved))
    in_edges = join_lookup(
        both_directions(graph.edges), estimates.pick(dst="id"), "dst", "left_semi"
    )
    in_edges = materialize(in_edges.distinct())
    sources = sweep_result.frame.where(f"core > {sweep_result.floor}").toDF(
        "src", "core"
    )
    src_expr = f"if(core > {sweep_result.ceiling}, {_ABOVE_SENTINEL}, src) AS src"
    edges = materialize_and_measure(
        join_lookup(in_edges, sources, "src").selectExpr(src_expr, "dst"), materialize
    )
    release(in_edges)
    sentinel = create_local_df(
        in_edges.sparkSession,
        [(_ABOVE_SENTINEL, sweep_result.ceiling + 1)],
        "id long, core long",
    )
    peeled = _peel_by_region(
        edges, estimates.frame.union(sentinel), sweep_result.floor, metrics
    )
    return sweep_result.frame.where(~is_unresolved).union(peeled)


def _peel_by_region(
    edges: Measured, estimates: DataFrame, min_core: int, metrics: Counter
) -> DataFrame:
    """Lower ``id, core`` estimates to core numbers of at least ``min_core``. Releases ``edges``."""
    capacity = max(min(ROWS_PER_TASK.of(estimates.sparkSession), edges.rows // 4), 1)
    num_partitions = 2 * (edges.rows // capacity + 1)
    states = _assign_partitions(estimates, edges.frame, capacity, num_partitions)
    partitioned_edges = materialize(
        join_ends(edges.frame, states.pick("id", "piece")).selectExpr(
            "src", "dst", "dst_piece AS piece", "NOT src_piece <=> dst_piece AS crosses"
        )
    )
    release(edges.frame)
    active, finalized_shells = None, []
    for iteration in count(1):
        metrics.update(passes=1, peeled=active.rows if active else num_partitions)
        updates = materialize_and_measure(
            _peel_partitions(partitioned_edges, states, active, min_core), materialize
        )
        states = _update_states(states, updates)
        active = materialize_and_measure(
            _find_stale_partitions(partitioned_edges, states, updates)
        )
        release(updates.frame)
        if not active.rows:
            break
        level = active.frame.agg(F.min("lowest")).first()[0]
        finalized = states.frame.where(f"core <= {level}")
        if (finalized_count := finalized.count()) >= _PRUNE_FRACTION * states.rows:
            min_core = level
            states = materialize_and_measure(
                states.frame.where(f"core > {level}"), materialize
            )
            remaining_edges = materialize_and_measure(
                join_ends(partitioned_edges, states.pick("id"), how="left_semi"),
                materialize,
            )
            release(partitioned_edges)
            partitioned_edges = remaining_edges.frame
            finalized_shells.append(finalized)
            metrics.update(shed=finalized_count)
            if remaining_edges.rows + states.rows <= capacity:
                metrics.update(passes=1, peeled=1)
                states = _peel_single_partition(partitioned_edges, states, min_core)
                break
        if iteration >= _FIRST_COLLAPSE and iteration.bit_count() == 1:
            states = _update_states(
                states,
                materialize_and_measure(
                    _collapse_chains(partitioned_edges, states, min_core)
                ),
            )
            active = None
    release(partitioned_edges)
    metrics.update(pieces=num_partitions)
    return reduce(DataFrame.union, finalized_shells, states.frame).select("id", "core")


def _assign_partitions(
    estimates: DataFrame, edges: DataFrame, capacity: int, num_partitions: int
) -> Measured:
    """Return ``id, piece, core``, where ``piece`` identifies the regions processed by one task."""
    degrees = materialize_and_measure(
        edges.groupBy(expr("dst AS id")).agg(F.count("*").alias("size"))
    ).frame
    regions = estimates.join(
        partition_into_regions(edges, degrees, capacity), "id", "left"
    )
    partition_expr = f"if(id = {_ABOVE_SENTINEL}, NULL, pmod(xxhash64(coalesce(region, id)), {num_partitions})) AS piece"
    return materialize_and_measure(
        regions.selectExpr("id", partition_expr, "core"), materialize
    )


def _update_states(states: Measured, updates: Measured) -> Measured:
    joined = join_lookup(states.frame, updates.pick("id", lower="core"), "id", "left")
    new_states = materialize_and_measure(
        joined.selectExpr("id", "piece", "least(core, lower) AS core"), materialize
    )
    release(states.frame)
    return new_states


def _count_neighbours_by_estimate(edges: DataFrame, states: Measured) -> DataFrame:
    """Return ``piece, id, core, count``: neighbour counts per estimate, so hubs have few rows."""
    neighbour_estimates = join_lookup(edges, states.pick("core", src="id"), "src")
    return neighbour_estimates.groupBy("piece", expr("dst AS id"), "core").count()


def _peel_single_partition(
    edges: DataFrame, states: Measured, min_core: int
) -> Measured:
    """Return the final states of a subgraph small enough to peel in a single partition."""
    edges = edges.selectExpr(
        "src", "dst", "0L AS piece", f"src = {_ABOVE_SENTINEL} AS crosses"
    )
    merged_states = replace(
        states, frame=states.frame.selectExpr("id", "0L AS piece", "core")
    )
    return _update_states(
        states,
        materialize_and_measure(_peel_partitions(edges, merged_states, None, min_core)),
    )


def _peel_partitions(
    edges: DataFrame, states: Measured, active: Measured | None, min_core: int
) -> DataFrame:
    """Peel the ``active`` partitions (all if None) and return ``id, core`` for lowered estimates.

    To account for the pruned shells, each page gets ``min_core`` virtual neighbours with that
    estimate, which keeps it from dropping below ``min_core``.
    """
    page_states = states.frame.where(f"id != {_ABOVE_SENTINEL}")
    if active:
        edges, page_states = (
            join_lookup(df, active, "piece", "left_semi") for df in (edges, page_states)
        )
    internal_edges = edges.where("NOT crosses AND src < dst").selectExpr(
        "piece", "src AS id", "dst"
    )
    return (
        _count_neighbours_by_estimate(edges.where("crosses"), states)
        .union(
            page_states.selectExpr("piece", "id", f"{min_core}L", f"{min_core}L").where(
                lit(min_core > 0)
            )
        )
        .unionByName(page_states, allowMissingColumns=True)
        .unionByName(internal_edges, allowMissingColumns=True)
        .groupBy("piece")
        .applyInArrow(_peel_partition, "id bigint, core bigint")
    )


def _find_stale_partitions(
    edges: DataFrame, states: Measured, updates: Measured
) -> DataFrame:
    """Return ``piece, lowest`` where an external neighbour's estimate dropped below a page's own."""
    lookups = {
        "src": updates.pick(src="id", fell_to="core"),
        "dst": states.pick("core", dst="id"),
    }
    boundary_updates = join_lookups(edges.where("crosses"), lookups)
    return (
        boundary_updates.where("fell_to < core")
        .groupBy("piece")
        .agg(F.min("fell_to").alias("lowest"))
    )


def _peel_partition(piece: pa.Table) -> pa.Table:
    """Lower one partition's estimates to their fixed point and return those that changed.

    Each row is an internal edge (``dst``), a ``count`` of external neighbours sharing an estimate,
    or a page's own estimate. Each count is treated as one weighted neighbour with a fixed estimate.
    """
    is_edge = pc.field("dst").is_valid()
    is_external = pc.field("count").is_valid()
    page_states = piece.filter(~is_edge & ~is_external).sort_by("id")
    internal_edges = piece.filter(is_edge)
    external_counts = piece.filter(is_external)
    ids = page_states["id"].to_numpy()
    endpoints = (internal_edges["id"], internal_edges["dst"], external_counts["id"])
    src_idx, dst_idx, boundary_idx = (
        np.searchsorted(ids, column.to_numpy()) for column in endpoints
    )
    pages = np.concatenate([src_idx, dst_idx, boundary_idx])
    neighbours = np.concatenate(
        [dst_idx, src_idx, len(ids) + np.arange(len(external_counts))]
    )
    weights = np.append(
        np.ones(2 * len(internal_edges), np.int64), external_counts["count"].to_numpy()
    )
    cores = np.append(
        page_states["core"].to_numpy(), external_counts["core"].to_numpy()
    )
    order = np.argsort(pages)
    _converge_core_estimates(cores, pages[order], neighbours[order], weights[order])
    new_estimates = pa.table({"id": ids, "core": cores[: len(ids)]})
    return new_estimates.filter(cores[: len(ids)] < page_states["core"].to_numpy())


def _converge_core_estimates(
    cores: np.ndarray, pages: np.ndarray, neighbours: np.ndarray, weights: np.ndarray
) -> None:
    """Lower each unsupported estimate in place to the h-index of its neighbours' estimates.

    Edges must be sorted by page. Only updated pages and their neighbours are rechecked.
    """
    degrees = np.bincount(pages)
    offsets = np.cumsum(degrees) - degrees
    support = np.add.reduceat(weights * (cores[neighbours] >= cores[pages]), offsets)
    worklist = np.flatnonzero(support < cores[: len(support)])
    while len(worklist):
        batch_degrees = degrees[worklist]
        batch_offsets = np.cumsum(batch_degrees) - batch_degrees
        edge_idx = np.repeat(
            offsets[worklist] - batch_offsets, batch_degrees
        ) + np.arange(batch_degrees.sum())
        edge_idx = edge_idx[np.lexsort((-cores[neighbours[edge_idx]], pages[edge_idx]))]
        page = pages[edge_idx]
        neighbour = neighbours[edge_idx]
        weight = weights[edge_idx]
        previous_cores = cores[page]
        cumulative_weight = np.cumsum(weight)
        running_support = cumulative_weight - np.repeat(
            (cumulative_weight - weight)[batch_offsets], batch_degrees
        )
        cores[worklist] = np.maximum.reduceat(
            np.minimum(running_support, cores[neighbour]), batch_offsets
        )
        lost_support = (cores[page] < cores[neighbour]) & (
            cores[neighbour] <= previous_cores
        )
        lost_support = neighbour[lost_support & (neighbour < len(support))]
        np.subtract.at(support, lost_support, 1)
        support[worklist] = np.add.reduceat(
            weight * (cores[neighbour] >= cores[page]), batch_offsets
        )
        worklist = np.union1d(worklist, lost_support)
        worklist = worklist[support[worklist] < cores[worklist]]


def _collapse_chains(edges: DataFrame, states: Measured, min_core: int) -> DataFrame:
    """Decrement the estimates of entire chains in one step.

    A page with no surplus support must be lowered whenever a neighbour with the same estimate is.
    """
    candidates = materialize_and_measure(
        _count_neighbours_by_estimate(edges, states)
        .join(states.frame.selectExpr("id", "core AS own"), "id")
        .groupBy("id", "own")
        .agg(expr("sum(if(core >= own, count, 0)) AS support"))
        .where(f"support <= own AND own > {min_core}")
    )
    chains = join_ends(edges, candidates.pick("id", "own")).where("src_own = dst_own")
    chains = materialize_and_measure(chains.select("src", "dst"))
    labelled = candidates.frame.join(
        label_connected_components(chains.frame, chains.rows), "id", "left"
    )
    labelled = materialize_and_measure(
        labelled.withColumn("component", coalesce("component", "id"))
    ).frame
    unsupported_components = (
        labelled.where("support < own").select("component").distinct()
    )
    return join_lookup(labelled, unsupported_components, "component").selectExpr(
        "id", "own - 1 AS core"
    )
