"""Link-based centrality scores: PageRank and HITS."""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fourmill.operators.graph.model import Graph
from fourmill.operators.graph.reverse import reverse_edges
from fourmill.operators.graph.tiles import Blocks, Values, computed, open_tiles
from fourmill.sources.scratch import checkpoint_with_metrics, materialize, release

# Scaling commutes with the hub and authority sums, so it is only needed often enough to prevent
# floating-point overflow and keep the query plan short.
_ITERATIONS_PER_RESCALE = 2

_RANK_PASSES_PER_CHECKPOINT = 5


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank, returning ``page, score`` with scores that sum to 1.

    Each score is the sum of contributions from incoming links, plus a uniform share of the
    teleport mass and the rank of dangling pages (those without outgoing links).
    """
    graph = Graph.from_links(links)
    blocks = Blocks.of(graph)
    page_count = max(graph.pages.rows, 1)
    out_degrees = graph.edges.groupBy("src").count()
    out_degrees, _ = blocks.pack(out_degrees, np.min_scalar_type(page_count)).stored()

    def compute_score(centred_sums: np.ndarray) -> np.ndarray:
        return np.maximum(1 / page_count + damping * centred_sums, 0)

    def compute_contribution(
        centred_sums: np.ndarray, out_degree: np.ndarray
    ) -> np.ndarray:
        return compute_score(centred_sums) / np.maximum(out_degree, 1)

    # Each page's sum of incoming contributions, minus the mean over all pages.
    last_checkpoint = centred_sums = Values(out_degrees.frame.limit(0), np.float64)
    with open_tiles(graph.edges, blocks) as tiles:
        for iteration in range(1, iterations + 1):
            contributions = computed(
                compute_contribution, np.float64, centred_sums, out_degrees
            )
            centred_sums = blocks.centred(tiles.summed(contributions))
            if iteration % _RANK_PASSES_PER_CHECKPOINT == 0 or iteration == iterations:
                centred_sums, _ = centred_sums.stored()
                release(*last_checkpoint.tables)
                last_checkpoint = centred_sums
    release(*out_degrees.tables)
    return graph.with_names(
        blocks.unpack(computed(compute_score, np.float64, centred_sums), "score double")
    )


def hubs_and_authorities(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Run Kleinberg's HITS, returning ``page, authority, hub`` with L2-normalized score columns."""
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    graph = Graph.from_links(links)
    blocks = Blocks.of(graph)
    with (
        open_tiles(graph.edges, blocks) as forward,
        open_tiles(reverse_edges(graph.edges), blocks) as backward,
    ):
        # Hub scores start at 1, so the initial authority scores are the in-degrees.
        last_checkpoint = authorities = _normalize_scores(forward.degrees())
        for iteration in range(2, iterations + 1):
            authorities = forward.summed(backward.summed(authorities))
            if iteration % _ITERATIONS_PER_RESCALE == 0 or iteration == iterations:
                authorities = _normalize_scores(authorities)
                release(*last_checkpoint.tables)
                last_checkpoint = authorities
        score_vectors = blocks.merged(authorities), backward.summed(authorities)
        scores = blocks.apply(
            computed(lambda *vectors: np.array(vectors), np.float64, *score_vectors),
            lambda start, stacked: [start + np.arange(stacked.shape[1]), *stacked],
            "id long, authority double, hub double",
        )
        sum_squares = {
            name: expr(f"sum({name} * {name})") for name in ("authority", "hub")
        }
        scores, sum_squares = checkpoint_with_metrics(
            scores, materialize, **sum_squares
        )
    release(*authorities.tables)
    normalized_cols = {
        name: col(name) / math.sqrt(total or 1.0) for name, total in sum_squares.items()
    }
    return graph.with_names(scores.withColumns(normalized_cols))


def _normalize_scores(scores: Values) -> Values:
    scores, total = scores.stored()
    return replace(
        computed(lambda vals: vals / total, np.float64, scores), tables=scores.tables
    )
