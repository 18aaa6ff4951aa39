"""Weakly connected components."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fourmill.operators.graph import remainder
from fourmill.operators.graph.model import (
    Graph,
    both_directions,
    join_ends,
    undirected,
    with_group_sizes,
)
from fourmill.operators.skew import Measured, join_lookup, materialize_and_measure
from fourmill.settings import ROWS_PER_TASK
from fourmill.sources.scratch import checkpoint, materialize, release


def weak_components(links: DataFrame) -> DataFrame:
    """Return ``page, component, component_size``, labelling each component by its smallest page."""
    graph = Graph.from_links(links)
    return describe_components(
        graph, label_connected_components(graph.edges, graph.edge_count)
    )


def describe_components(graph: Graph, labels: DataFrame) -> DataFrame:
    """Derive component names and sizes from ``id, component``. Unlabelled pages are singletons."""
    labels = checkpoint(
        graph.pages.frame.join(labels, "id", "left").selectExpr(
            "page", "coalesce(component, id) AS label"
        )
    )
    components = labels.groupBy("label").agg(
        F.min("page").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(labels, components, "label").drop("label")


def label_connected_components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return ``id, component`` for the pages that have a neighbour. Each label is a member's ID.

    Each pass merges every page into the lowest-hashing page among itself and its neighbours. This
    removes a constant fraction of pages in expectation, so even a long chain takes a logarithmic
    number of passes (the randomised contraction of Bögeholz, Brand and Todor).
    """
    # Contract until the remaining edges are at most a quarter of the input and fit in one task.
    max_local_edges = min(ROWS_PER_TASK.of(edges.sparkSession), edge_count // 4)
    merge_maps = []
    for level in count():
        merge_map = materialize_and_measure(
            both_directions(edges)
            .groupBy(col("src").alias("id"))
            .agg(expr(f"min_by(dst, xxhash64({level}, dst)) AS pick"))
            .selectExpr(
                "id",
                f"if(xxhash64({level}, pick) < xxhash64({level}, id), pick, id) head",
            )
        )
        merge_maps.append(merge_map.frame)
        contracted_edges = join_ends(edges, merge_map).selectExpr(
            "src_head AS src", "dst_head AS dst"
        )
        remaining_edges = materialize_and_measure(
            undirected(contracted_edges.where("src != dst")), materialize
        )
        if level:
            release(edges)
        edges = remaining_edges.frame
        if remaining_edges.rows <= max_local_edges:
            break
    single_group = both_directions(edges).groupBy()
    labels = single_group.applyInArrow(
        remainder.label_cycles, remainder.COMPONENTS_SCHEMA
    )
    for merge_map in reversed(merge_maps):
        labels = join_lookup(
            merge_map, labels.toDF("head", "component"), "head", "left"
        ).selectExpr("id", "coalesce(component, head) AS component")
    return labels


def split_off_small_components(edges: Measured) -> tuple[DataFrame, Measured | None]:
    """Return the edges of components that fit in one task, and those of larger ones (or None).

    Small components are hashed into partitions of about one task's size, identified by ``piece``.
    """
    rows_per_task = ROWS_PER_TASK.of(edges.frame.sparkSession)
    if edges.rows <= rows_per_task:
        return edges.frame.withColumn("piece", lit(0)), None
    labels = label_connected_components(edges.frame, edges.rows).toDF("src", "island")
    edges_with_sizes = with_group_sizes(
        checkpoint(join_lookup(edges.frame, labels, "src")), "island", "n"
    )
    partition_expr = (
        f"pmod(xxhash64(island), {-(-edges.rows // rows_per_task)}) AS piece"
    )
    small_components = edges_with_sizes.where(f"n <= {rows_per_task}").selectExpr(
        "src", "dst", partition_expr
    )
    large_components = materialize_and_measure(
        edges_with_sizes.where(f"n > {rows_per_task}").select("src", "dst"), materialize
    )
    return small_components, large_components if large_components.rows else None
