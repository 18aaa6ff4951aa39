"""Breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, lit

from fourmill.operators.graph import remainder
from fourmill.operators.graph.contraction import Contraction
from fourmill.operators.graph.model import Channel, Graph, open_channel
from fourmill.operators.graph.reverse import reverse_edges
from fourmill.operators.skew import join_lookup, materialize_and_measure
from fourmill.settings import ROWS_PER_TASK
from fourmill.sources.scratch import checkpoint_with_metrics, materialize, release
from fourmill.sources.tables import create_local_df

# After this many iterations, a search is stalled if it would need as many again at its current rate.
PATIENT_PASSES = 12

# Once this fraction of the pages is visited, edges into visited pages are pruned.
_COVERAGE_THRESHOLD = 0.75


def routes_to_top_page(links: DataFrame) -> DataFrame:
    """Return each page's shortest distance and next hop to the page with the highest in-degree.

    The output is ``page, hops, next_page``; the last two are null if there is no path. Ties are
    broken by the smallest page.
    """
    graph = Graph.from_links(links)
    top_page = graph.edges.groupBy("dst").count().orderBy(desc("count"), "dst").first()
    target_id = top_page.dst if top_page else 0
    num_pages = max(graph.pages.rows, 1)
    distances = materialize_and_measure(
        search(reverse_edges(graph.edges), [target_id] if top_page else [])
    )
    # The next hop is the out-neighbour closest to the target, so only dst needs a distance lookup.
    next_hops = materialize(
        join_lookup(
            graph.edges.where(f"src != {target_id}"),
            distances.pick("hops", dst="id"),
            "dst",
        )
        .groupBy(expr("src AS id"))
        .agg(expr(f"min(hops * {num_pages}L + dst) AS way"))
        .selectExpr(
            "id", f"int(way DIV {num_pages} + 1) AS hops", f"way % {num_pages} AS next"
        )
    )
    next_hops = join_lookup(
        next_hops, graph.pages.pick(next="id", next_page="page"), "next"
    )
    routes = graph.pages.frame.join(next_hops.hint("merge"), "id", "left")
    return routes.selectExpr(
        "page", f"if(id = {target_id}, 0, hops) AS hops", "next_page"
    )


def search(edges: DataFrame, starts: list[int]) -> DataFrame:
    """Return ``id, hops`` for every page reachable from ``starts``, with no depth limit.

    One iteration per BFS level covers most of a web graph. If the search stalls on long chains,
    they are contracted, unless the remaining edges can be processed in a single task.
    """
    visited = create_local_df(
        edges.sparkSession, [(start, 0) for start in starts], remainder.REACHED_SCHEMA
    )
    # The frontier is encoded as self-loops alongside the remaining edges.
    edges = edges.where("src != dst").union(visited.select("id", "id"))
    depth = 0
    while True:
        states, iterations, has_frontier, is_stalled = _advance_frontier(
            edges.withColumn("length", lit(1)), pause=True
        )
        visited = visited.union(_offset_hops(states.where("hops > 0"), depth))
        if not has_frontier:
            return visited
        depth += iterations
        unvisited_edges = join_lookup(
            edges, states.selectExpr("id AS dst"), "dst", "left_anti"
        )
        frontier_loops = states.where("fresh").select("id", "id")
        remaining = materialize_and_measure(
            unvisited_edges.select("src", "dst").union(frontier_loops), materialize
        )
        release(edges)
        edges = remaining.frame
        if remaining.rows <= ROWS_PER_TASK.of(edges.sparkSession):
            distances = edges.groupBy().applyInArrow(
                remainder.finish_search, remainder.REACHED_SCHEMA
            )
            return visited.union(_offset_hops(distances, depth))
        if is_stalled:
            return visited.union(_offset_hops(_search_with_contraction(edges), depth))


def _offset_hops(distances: DataFrame, depth: int) -> DataFrame:
    return distances.selectExpr("id", f"hops + {depth} AS hops")


def _search_with_contraction(edges: DataFrame) -> DataFrame:
    def compute_min_distance(incident_edges: DataFrame) -> DataFrame:
        incoming_edges = incident_edges.where("incoming AND hops IS NOT NULL")
        return incoming_edges.groupBy("page").agg(expr("min(hops + length)"))

    contraction = Contraction.of(edges)
    core_states, *_ = _advance_frontier(contraction.core.frame, pause=False)
    return contraction.expand(core_states.drop("fresh"), compute_min_distance).where(
        "hops > 0"
    )


def _advance_frontier(
    edges: DataFrame, pause: bool
) -> tuple[DataFrame, int, bool, bool]:
    """Expand the frontier until it is empty.

    With ``pause``, stop early once most pages are visited or the search stalls. Returns the visited
    pages, the iteration count, whether the frontier is non-empty, and whether the search stalled.
    """
    num_pages = edges.select("dst").distinct().count()
    states = edges.where("src = dst").selectExpr(
        "src AS id", "0 AS hops", "true AS fresh"
    )
    iterations, max_frontier_size = 0, 0
    with open_channel(edges, num_pages) as channel:
        fits_single_task = channel.edge_count <= ROWS_PER_TASK.of(edges.sparkSession)
        while True:
            previous_states, iterations = states, iterations + 1
            states, metrics = checkpoint_with_metrics(
                _relax_edges(channel, states),
                materialize,
                all=count("*"),
                new=count_if("fresh"),
            )
            release(previous_states)
            is_slow = (
                iterations >= PATIENT_PASSES
                and metrics["new"] * iterations < num_pages - metrics["all"]
            )
            is_stalled = metrics["new"] <= max_frontier_size and (
                is_slow or fits_single_task
            )
            if (
                not metrics["new"]
                or pause
                and (is_stalled or metrics["all"] >= _COVERAGE_THRESHOLD * num_pages)
            ):
                return states, iterations, metrics["new"] > 0, is_stalled
            max_frontier_size = max(max_frontier_size, metrics["new"])


def _relax_edges(channel: Channel, states: DataFrame) -> DataFrame:
    """Relax only the frontier's outgoing edges. Pages whose distance improves form the next frontier."""
    messages = channel.send(states.where("fresh").drop("fresh"))
    # Encode new candidates as odd numbers so that a page's current distance wins a tie.
    distances = states.selectExpr("id", "2L * hops AS way")
    distances = distances.union(messages.selectExpr("dst", "2L * (hops + length) + 1"))
    shortest = distances.groupBy("id").agg(F.min("way").alias("way"))
    return shortest.selectExpr("id", "int(way div 2) AS hops", "way % 2 = 1 AS fresh")
