"""Refine k-core number estimates with full-graph sweeps that avoid shuffling edges.

Each sweep sets a page's estimate to the h-index of its neighbours' estimates: the largest h such
that h neighbours have an estimate of at least h. A level that no estimate crossed in the last sweep
is stable, so only estimates within the range of the latest decreases can still change.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fourmill.operators.graph.model import Graph, both_directions
from fourmill.operators.graph.tiles import Blocks, Values, computed, open_tiles
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import materialize, release

register_module_by_value(__name__)

# Peeling pages region by region moves more data than this many sweeps over them.
_SWEEPS_PER_PEEL = 100

_SWEEPS_PER_CONVERGENCE_CHECK = 3


@dataclass(frozen=True)
class CoreEstimates:
    """Estimated ``id, core`` for all pages. Values in ``(floor, ceiling]`` may be overestimates."""

    frame: DataFrame
    floor: int
    ceiling: int
    final_pages: int
    sweeps: int


def sweep_cores(graph: Graph) -> CoreEstimates:
    """Sweep until most estimates have converged, or few have decreased, as happens on long chains."""
    blocks = Blocks.of(graph, directions=2)
    num_decreases = 0
    with open_tiles(both_directions(graph.edges), blocks) as tiles:
        (cores, _), max_core = tiles.degrees().stored(), blocks.pages
        for sweeps in count(1):
            downcast_cores = computed(np.asarray, np.min_scalar_type(max_core), cores)
            previous, cores = cores, tiles.chosen(
                downcast_cores, _compute_h_index, _compute_hub_h_index
            )
            if sweeps % _SWEEPS_PER_CONVERGENCE_CHECK == 1:
                levels = _collect_level_stats(blocks, previous, cores)
                changed_levels = [row for row in levels if row.fell]
                max_core = max(row.core for row in levels)
                floor = min((row.core for row in changed_levels), default=0)
                ceiling = max((row.fell_from for row in changed_levels), default=0)
                num_unconverged = sum(
                    row.pages for row in levels if floor < row.core <= ceiling
                )
                num_decreases += sum(row.fell for row in changed_levels)
                if sweeps * blocks.pages >= _SWEEPS_PER_PEEL * min(
                    num_unconverged, num_decreases
                ):
                    break
            release(*previous.tables)
    df = materialize(blocks.unpack(computed(np.asarray, np.int64, cores), "core long"))
    release(*previous.tables, *cores.tables)
    return CoreEstimates(df, floor, ceiling, blocks.pages - num_unconverged, sweeps)


def _collect_level_stats(blocks: Blocks, previous: Values, current: Values) -> list:
    """Collect each level's page count, number of pages that just dropped to it, and previous maximum.

    After a sweep, a graph with m edges has no estimate above sqrt(2m), so the result is small.
    """
    stacked = computed(lambda *both: np.array(both), np.int64, previous, current)
    block_stats = blocks.apply(
        stacked, _block_level_stats, "core long, pages long, fell long, fell_from long"
    )
    agg_exprs = (
        "sum(pages) AS pages",
        "sum(fell) AS fell",
        "max(fell_from) AS fell_from",
    )
    return block_stats.groupBy("core").agg(*map(expr, agg_exprs)).collect()


def _block_level_stats(_: int, both: np.ndarray) -> list[np.ndarray]:
    previous, current = both
    page_counts = np.bincount(current)
    decrease_counts = np.bincount(
        current[current < previous], minlength=len(page_counts)
    )
    max_previous = np.zeros_like(page_counts)
    np.maximum.at(max_previous, current, previous)
    return [np.arange(len(page_counts)), page_counts, decrease_counts, max_previous]


def _compute_h_index(pages: np.ndarray, cores: np.ndarray) -> np.ndarray:
    """Return the h-index of ``cores`` for each page. ``pages`` must be sorted in ascending order."""
    sizes = np.bincount(pages)
    offsets = pages * (cores.max() + 1)
    cores_desc = offsets - np.sort(offsets - cores)
    ranks = np.arange(len(pages)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.bincount(pages[cores_desc > ranks], minlength=len(sizes))


def _compute_hub_h_index(tallies: DataFrame) -> DataFrame:
    cumulative_count = "sum(count) OVER (PARTITION BY id ORDER BY value DESC)"
    return (
        tallies.selectExpr("id", f"least(value, {cumulative_count}) AS core")
        .groupBy("id")
        .max("core")
    )
