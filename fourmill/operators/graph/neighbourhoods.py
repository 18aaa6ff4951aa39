"""Local graph structure: triangle counting, co-citation and community detection."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr

from fourmill.operators.cooccurrence import Groups, count_shared_groups
from fourmill.operators.graph.model import Graph, both_directions, join_ends, undirected
from fourmill.operators.graph.reverse import filter_valid_links
from fourmill.operators.graph.tiles import Blocks, computed, open_tiles
from fourmill.operators.ranking import top_k_per_group
from fourmill.operators.skew import join_lookup, materialize_and_measure
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import checkpoint, materialize, release

register_module_by_value(__name__)

# A page's vote has weight _VOTE_WEIGHT // max(degree, _VOTE_DEGREE_FLOOR).
_VOTE_WEIGHT = 1000
_VOTE_DEGREE_FLOOR = 20

# Each vote is encoded as one integer: label * _VOTE_ENCODING_BASE + weight.
_VOTE_ENCODING_BASE = _VOTE_WEIGHT // _VOTE_DEGREE_FLOOR + 1


def cocited_pages(links: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Return ``page, place, related_page, shared_sources``: each page's top ``k`` co-citations."""
    citations = (
        filter_valid_links(links).where("src != dst").select("src", "dst").distinct()
    )
    citations = checkpoint(citations)
    # Filter early: most pages have too few sources to reach min_shared.
    candidates = (
        citations.groupBy("dst").count().where(col("count") >= min_shared).drop("count")
    )
    citations = join_lookup(citations, candidates, "dst", "left_semi")
    pairs = count_shared_groups(
        Groups.from_rows(checkpoint(citations), "src", "dst"), min_shared, k
    )
    related = pairs.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (page, related_page)",
        "shared AS shared_sources",
    )
    ranked = top_k_per_group(related, ["page"], "shared_sources", "related_page", k)
    return ranked.select("page", "place", "related_page", "shared_sources")


def triangle_counts(links: DataFrame) -> DataFrame:
    """Return ``page, neighbour_count, triangles, clustering``, treating links as undirected.

    Each edge is oriented towards its higher-degree endpoint. With m edges, an adjacency list then
    has at most sqrt(2m) entries, and almost none for a hub. Each triangle is found exactly once by
    intersecting two of these lists.
    """
    graph = Graph.from_links(links)
    edges = checkpoint(undirected(graph.edges))
    degrees = materialize_and_measure(
        edges.selectExpr("explode(array(src, dst)) AS id", "src != dst AS counts")
        .groupBy("id")
        .agg(count_if("counts").alias("degree"))
    )
    adjacency = materialize_and_measure(
        join_ends(edges.where("src != dst"), degrees)
        .groupBy(expr("if(src_degree <= dst_degree, src, dst) AS low"))
        .agg(expr("collect_list(if(src_degree <= dst_degree, dst, src)) AS above_low"))
    )
    wedges = adjacency.frame.where("size(above_low) > 1").withColumn(
        "mid", explode("above_low")
    )
    triangle_vertices = (
        join_lookup(wedges, adjacency.pick(mid="low", above_mid="above_low"), "mid")
        .selectExpr(
            "low", "mid", "explode(array_intersect(above_low, above_mid)) AS high"
        )
        .selectExpr("explode(array(low, mid, high))", "0L", "1L")
    )
    totals = (
        degrees.frame.selectExpr("id", "degree", "0L AS corner")
        .union(triangle_vertices)
        .groupBy("id")
        .agg(
            F.sum("degree").alias("neighbour_count"), F.sum("corner").alias("triangles")
        )
    )
    clustering_coefficient = expr(
        "if(neighbour_count < 2, 0D, 2D * triangles / (neighbour_count * (neighbour_count - 1D)))"
    )
    return graph.named(totals.withColumn("clustering", clustering_coefficient), "id")


def communities(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``page, community, community_size`` using synchronous weighted label propagation.

    Each page and its neighbours vote for their own labels. Vote weight decreases with degree so
    that hubs do not dominate the graph. Ties go to the largest label.
    """
    graph = Graph.from_links(links)
    blocks = Blocks.of(graph, directions=2)
    dtype = np.min_scalar_type(graph.pages.rows * _VOTE_ENCODING_BASE)
    self_loops = graph.ids.select("id", "id")
    labels = blocks.pack(self_loops, dtype)
    with open_tiles(both_directions(graph.edges).union(self_loops), blocks) as tiles:
        voter_counts, _ = tiles.degrees().stored()
        for _ in range(iterations):
            votes = computed(_encode_votes, dtype, labels, voter_counts)
            previous_labels, labels = labels, tiles.chosen(
                votes, _select_winning_labels, _select_winning_hub_labels
            )
            release(*previous_labels.tables)
    members = materialize(
        blocks.unpack(computed(np.asarray, np.int64, labels), "community long")
    )
    release(*labels.tables, *voter_counts.tables)
    sizes = members.groupBy(expr("community AS id")).agg(
        count("*").alias("community_size")
    )
    named_communities = graph.with_names(sizes.selectExpr("*", "id AS community"))
    members = join_lookup(members, named_communities, "community")
    return graph.with_names(
        members.selectExpr("id", "page AS community", "community_size")
    )


def _encode_votes(labels: np.ndarray, voters: np.ndarray) -> np.ndarray:
    degrees = voters.astype(np.int64) - 1
    weights = _VOTE_WEIGHT // np.maximum(degrees, _VOTE_DEGREE_FLOOR)
    return labels.astype(np.int64) * _VOTE_ENCODING_BASE + weights


def _select_winning_labels(pages: np.ndarray, ballots: np.ndarray) -> np.ndarray:
    """Return the label with the highest total weight for each page.

    Ties go to the largest label. ``pages`` must be sorted in ascending order.
    """
    label_base = ballots.max() // _VOTE_ENCODING_BASE + 1
    page_label_keys, weights = np.divmod(
        np.sort(pages * label_base * _VOTE_ENCODING_BASE + ballots), _VOTE_ENCODING_BASE
    )
    offsets = np.flatnonzero(np.diff(page_label_keys, prepend=-1))
    scores = (
        np.add.reduceat(weights, offsets) * label_base
        + page_label_keys[offsets] % label_base
    )
    best_scores = np.zeros(pages[-1] + 1, np.int64)
    np.maximum.at(best_scores, pages[offsets], scores)
    return best_scores % label_base


def _select_winning_hub_labels(tallies: DataFrame) -> DataFrame:
    return (
        tallies.groupBy("id", expr(f"value DIV {_VOTE_ENCODING_BASE} AS label"))
        .agg(expr(f"sum(value % {_VOTE_ENCODING_BASE} * count) AS weight"))
        .groupBy("id")
        .agg(expr("max(struct(weight, label)).label"))
    )
