"""Strongly connected components (SCCs) and the bow-tie structure around the largest one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, expr

from fourmill.operators.graph import remainder
from fourmill.operators.graph.contraction import Contraction
from fourmill.operators.graph.islands import (
    describe_components,
    split_off_small_components,
)
from fourmill.operators.graph.model import (
    PASSES_PER_CHECKPOINT,
    Graph,
    join_ends,
    open_channel,
)
from fourmill.operators.graph.search import search
from fourmill.operators.skew import Measured, materialize_and_measure
from fourmill.settings import ROWS_PER_TASK
from fourmill.sources.scratch import checkpoint_with_metrics, materialize, release

_SHRINK_RATIO_THRESHOLD = 0.9


def strong_components(links: DataFrame) -> DataFrame:
    """Return ``page, component, component_size`` for the strongly connected components.

    One forward-backward search from a high-degree pivot finds the giant component typical of web
    graphs. The rest is trimmed of sources and sinks and split into weakly connected components.
    Small ones are solved in parallel within tasks. Large ones go through chain contraction and
    bidirectional colouring until they are small enough.
    """
    graph = Graph.from_links(links)
    return describe_components(graph, _label_cycles(graph.edges.where("src != dst")))


def bow_tie_regions(links: DataFrame) -> DataFrame:
    """Return ``page, region``, classifying each page relative to the graph's core.

    The ``core`` is the largest SCC, with ties broken by smallest page. Other pages can reach the
    core (``in``), are reachable from it (``out``), or neither (``apart``).
    """
    graph = Graph.from_links(links)
    edges = graph.edges.where("src != dst")
    colours = _colour_from_top_hub(edges)
    regions, sizes = checkpoint_with_metrics(
        _assign_regions(graph, colours),
        materialize,
        **{
            name: count_if(col("region") == name)
            for name in ("core", "in", "out", "apart")
        },
    )
    # No SCC spans regions, so a core larger than every other region must be the largest SCC.
    if sizes["core"] > max(sizes["in"], sizes["out"], sizes["apart"]):
        return regions
    core = (
        graph.ids.join(_refine_components(edges, colours, attempt=0), "id", "left")
        .groupBy(coalesce("component", "id"))
        .agg(count("*").alias("pages"), F.min("id").alias("smallest"))
        .orderBy(desc("pages"), "smallest")
        .first()
    )
    release(regions)
    return _assign_regions(
        graph, _colour_from_pivot(edges, core.smallest if core else 0)
    )


def _assign_regions(graph: Graph, colours: DataFrame) -> DataFrame:
    """Return ``page, region`` relative to the SCC of the pivot used for ``colours``."""
    region_expr = """CASE WHEN forward = backward THEN 'core' WHEN backward IS NOT NULL THEN 'in'
        WHEN forward IS NOT NULL THEN 'out' ELSE 'apart' END AS region"""
    return graph.pages.frame.join(_colours_by_page(colours), "id", "left").selectExpr(
        "page", region_expr
    )


def _label_cycles(edges: DataFrame) -> DataFrame:
    """Return ``id, component`` for at least the pages on a cycle. Each label is a member's ID."""
    return _refine_components(edges, _colour_from_top_hub(edges), attempt=0)


def _colour_from_top_hub(edges: DataFrame) -> DataFrame:
    top_hub = _degree_products(edges).orderBy(desc("paths"), "id").first()
    return _colour_from_pivot(edges, top_hub.id if top_hub else 0)


def _refine_components(edges: DataFrame, colours: DataFrame, attempt: int) -> DataFrame:
    resolved_labels, unresolved_edges = _split_by_colour(edges, colours)
    small_components, large_components = split_off_small_components(
        _trim_sources_and_sinks(unresolved_edges)
    )
    local_labels = small_components.groupBy("piece").applyInArrow(
        remainder.label_cycles, remainder.COMPONENTS_SCHEMA
    )
    if large_components is None:
        return local_labels.union(resolved_labels)
    contraction = Contraction.of(large_components.frame)
    core = contraction.core
    core_labels = _refine_components(
        core.frame, _colour_from_all(core, attempt), attempt + 1
    )
    return local_labels.union(resolved_labels).union(
        contraction.expand(core_labels, _infer_bypassed_components)
    )


def _infer_bypassed_components(spokes: DataFrame) -> DataFrame:
    """Assign each contracted page to the component it has edges both to and from, if any."""
    by_component = spokes.groupBy("page", coalesce("component", "id"))
    candidates = by_component.agg(expr("min(incoming) != max(incoming) AS closes"))
    return candidates.where("closes").drop("closes")


def _colours_by_page(colours: DataFrame) -> DataFrame:
    """Pivot the colours of the bidirectional graph to ``id, forward, backward``."""
    return colours.groupBy(expr("id div 2 AS id")).agg(
        expr("min(colour) FILTER (WHERE id % 2 = 0) AS forward"),
        expr("min(colour) FILTER (WHERE id % 2 = 1) AS backward"),
    )


def _build_bidirectional_graph(edges: DataFrame) -> DataFrame:
    """Map the graph to even IDs and its reverse to odd IDs, so one pass covers both directions."""
    return edges.selectExpr(
        "inline(array(struct(2 * src, 2 * dst), struct(2 * dst + 1, 2 * src + 1))) AS (src, dst)"
    )


def _colour_from_pivot(edges: DataFrame, pivot: int) -> DataFrame:
    """Colour the pages reachable from ``pivot`` in the bidirectional graph."""
    reached = search(_build_bidirectional_graph(edges), [2 * pivot, 2 * pivot + 1])
    return reached.selectExpr("id", f"{pivot}L AS colour")


def _colour_from_all(edges: Measured, attempt: int) -> DataFrame:
    """Colour each page of the bidirectional graph with the lowest-hashing page that reaches it."""
    bidirectional_edges = _build_bidirectional_graph(edges.frame)
    pages = materialize_and_measure(
        bidirectional_edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    )
    states = pages.frame.selectExpr("id", "id div 2 AS colour")
    min_colour_expr = f"min_by(colour, xxhash64({attempt}, colour))"
    changed_expr = f"{min_colour_expr} != min(if(src = dst, colour, NULL))"
    bidirectional_edges = bidirectional_edges.union(pages.frame.select("id", "id"))
    with open_channel(bidirectional_edges, pages.rows) as channel:
        while True:
            for _ in range(PASSES_PER_CHECKPOINT):
                states = (
                    channel.send(states.select("id", "colour"))
                    .groupBy(expr("dst AS id"))
                    .agg(
                        expr(f"{min_colour_expr} AS colour"),
                        expr(f"{changed_expr} AS changed"),
                    )
                )
            states, metrics = checkpoint_with_metrics(
                states, changes=count_if("changed")
            )
            if not metrics["changes"]:
                return states.drop("changed")


def _split_by_colour(
    edges: DataFrame, colours: DataFrame
) -> tuple[DataFrame, Measured]:
    """Return the SCC labels resolved by colouring, and the edges that may still lie on a cycle.

    A page whose forward and backward colours match belongs to that colour's SCC. Pages that
    differ in either colour cannot be in the same SCC.
    """
    page_colours = materialize_and_measure(_colours_by_page(colours))
    unresolved_edges = (
        join_ends(edges, page_colours, how="left")
        .where("src_forward <=> dst_forward AND src_backward <=> dst_backward")
        .where("(src_forward = src_backward) IS NOT TRUE")
    )
    resolved_labels = page_colours.frame.where("forward = backward").select(
        "id", "forward"
    )
    return resolved_labels, materialize_and_measure(
        unresolved_edges.select("src", "dst")
    )


def _trim_sources_and_sinks(edges: Measured) -> Measured:
    """Remove sources and sinks until the graph fits in one task or a pass removes too few edges."""
    while edges.rows > ROWS_PER_TASK.of(edges.frame.sparkSession):
        interior_pages = materialize_and_measure(
            _degree_products(edges.frame).where("paths > 0")
        )
        remaining_edges = join_ends(
            edges.frame, interior_pages.pick("id"), how="left_semi"
        )
        previous_edges = edges
        edges = materialize_and_measure(
            remaining_edges.select("src", "dst"), materialize
        )
        release(previous_edges.frame)
        if edges.rows > _SHRINK_RATIO_THRESHOLD * previous_edges.rows:
            break
    return edges


def _degree_products(edges: DataFrame) -> DataFrame:
    """Return ``id, paths``, where ``paths`` is the page's in-degree times its out-degree."""
    return (
        edges.selectExpr("posexplode(array(dst, src)) AS (outgoing, id)")
        .groupBy("id")
        .agg(expr("double(sum(outgoing)) * sum(1 - outgoing) AS paths"))
    )
