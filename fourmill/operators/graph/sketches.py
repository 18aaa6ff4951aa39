"""Approximate distinct counts over the link graph, using bounded-size HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    xxhash64,
)

from fourmill.operators.graph.model import Graph, open_channel
from fourmill.operators.graph.reverse import filter_valid_links
from fourmill.sources.scratch import checkpoint


def source_sketches(links: DataFrame, by: str, precision: int = 14) -> DataFrame:
    """Compute ``link_count`` and a ``sketch`` of the sources, grouped by ``dst`` and ``by``.

    The standard error is 1.04 / sqrt(2 ** precision). Low-cardinality sketches take only a few bytes.
    """
    # Sources are hashed first because the sketch would ignore an empty string.
    sketch = hll_sketch_agg(xxhash64("src"), precision).alias("sketch")
    return (
        filter_valid_links(links)
        .groupBy("dst", by)
        .agg(count("*").alias("link_count"), sketch)
    )


def estimate_sources(sketches: DataFrame) -> DataFrame:
    """Merge source sketches into ``dst, link_count, source_estimate``."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("dst").agg(
        F.sum("link_count").alias("link_count"),
        least(estimate, F.sum("link_count")).alias("source_estimate"),
    )


def backlink_reach(
    links: DataFrame, max_hops: int = 3, precision: int = 11
) -> DataFrame:
    """Estimate how many pages can reach each page within ``hops``, including the page itself.

    Returns ``page, hops, reach_estimate``. Each iteration merges a page's sketch with those of its
    in-neighbours (Boldi, Rosa and Vigna's HyperANF), so the cost scales with the number of edges
    rather than the number of paths.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, not {max_hops}")
    graph = Graph.from_links(links)
    edges = graph.edges.union(graph.ids.select("id", "id"))
    target_id = col("dst").alias("id")
    sketches = checkpoint(
        edges.groupBy(target_id).agg(hll_sketch_agg("src", precision).alias("sketch"))
    )
    estimates = sketches.selectExpr(
        "id", "1 AS hops", "hll_sketch_estimate(sketch) AS estimate"
    )
    with open_channel(edges, graph.pages.rows, 2**precision + 64) as channel:
        for hops in range(2, max_hops + 1):
            merged_sketch = hll_union_agg("sketch").alias("sketch")
            sketches = checkpoint(
                channel.send(sketches).groupBy(target_id).agg(merged_sketch)
            )
            estimates = estimates.union(
                sketches.selectExpr("id", str(hops), "hll_sketch_estimate(sketch)")
            )
    running_max = "max(estimate) OVER (PARTITION BY id ORDER BY hops)"
    capped_estimate = f"least({running_max}, {graph.pages.rows}L) AS reach_estimate"
    return graph.named(estimates.selectExpr("id", "hops", capped_estimate), "id")
