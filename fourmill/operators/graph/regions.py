"""Graph partitioning into connected regions of bounded size, each small enough for one task.

Hash partitioning by page would cut nearly every edge. Regions keep neighbours together, so updates
that propagate along edges can cross an entire region in one distributed pass.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fourmill.operators.graph.model import join_ends
from fourmill.operators.skew import join_lookup, materialize_and_measure
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import materialize, release

register_module_by_value(__name__)


def partition_into_regions(
    edges: DataFrame, sizes: DataFrame, capacity: int
) -> DataFrame:
    """Return ``id, region``, given edges in both directions and an ``id, size`` row per page.

    Each region is identified by one of its pages, which may have no output row itself. A region's
    total size is at most ``capacity``, unless it is a single page. In each pass, a third of the
    regions merge with as many neighbours as fit, so regions grow geometrically. Once at most
    ``capacity`` edges connect mergeable regions, a single task performs the remaining merges.
    """
    merge_maps = []
    to_release = []
    sizes = materialize_and_measure(sizes)
    for level in range(3 * capacity.bit_length()):
        mergeable_edges = join_ends(edges, sizes).where(
            f"src_size + dst_size <= {capacity}"
        )
        mergeable_edges = materialize_and_measure(mergeable_edges, materialize)
        release(*to_release)
        to_release = [mergeable_edges.frame, sizes.frame]
        if mergeable_edges.rows <= capacity:
            single_group = mergeable_edges.frame.groupBy()
            merged_regions = single_group.applyInArrow(
                lambda table: _grow_regions(capacity, table), "id long, head long"
            )
            merge_maps.append(materialize(merged_regions))
            break
        merge_map = materialize_and_measure(
            _plan_merges(mergeable_edges.frame, level, capacity), materialize
        )
        merge_maps.append(merge_map.frame)
        endpoint_exprs = (
            f"coalesce({endpoint}_head, {endpoint}) AS {endpoint}"
            for endpoint in ("src", "dst")
        )
        edges = join_ends(mergeable_edges.frame, merge_map, how="left").selectExpr(
            *endpoint_exprs
        )
        edges = edges.where("src != dst").distinct()
        merged_regions = join_lookup(sizes.frame, merge_map, "id", "left").groupBy(
            expr("nvl(head, id) AS id")
        )
        sizes = materialize_and_measure(
            merged_regions.agg(F.sum("size").alias("size")), materialize
        )
    return _resolve_merges(merge_maps, to_release)


def _plan_merges(edges: DataFrame, level: int, capacity: int) -> DataFrame:
    """Return ``id, head``, mapping non-target regions to their smallest adjacent merge target.

    Each target accepts regions in ascending order of size, up to ``capacity``.
    """
    is_target = f"pmod(xxhash64({level}, {{}}), 3) = 0".format
    cumulative_size_expr = (
        "sum(src_size) OVER (PARTITION BY host.dst ORDER BY src_size, src)"
    )
    return (
        edges.where(f"{is_target('dst')} AND NOT {is_target('src')}")
        .groupBy("src", "src_size")
        .agg(expr("min(struct(dst_size, dst)) AS host"))
        .selectExpr(
            "src AS id",
            "host.dst AS head",
            f"host.dst_size + {cumulative_size_expr} AS total",
        )
        .where(f"total <= {capacity}")
        .drop("total")
    )


def _resolve_merges(
    merge_maps: list[DataFrame], to_release: list[DataFrame]
) -> DataFrame:
    """Resolve each page's final region.

    An ID is merged into another at most once, so the mappings can be unioned without deduplication.
    """
    regions = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        resolved = join_lookup(merge_map, regions.toDF("head", "last"), "head", "left")
        to_release += [merge_map, regions]
        regions = materialize(
            regions.union(resolved.selectExpr("id", "coalesce(last, head)"))
        )
    release(*to_release)
    return regions.toDF("id", "region")


def _grow_regions(capacity: int, edges: pa.Table) -> pa.Table:
    """Grow each region breadth-first, up to ``capacity``."""
    edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")]).to_pydict()
    adjacency = defaultdict(list)
    sizes = dict(zip(edges["src"], edges["src_size"]))
    region_by_page = {}
    for src, dst in zip(edges["src"], edges["dst"]):
        adjacency[src].append(dst)
    seeds = list(adjacency)
    while seeds:
        root = seeds.pop()
        queue, remaining_capacity = [root], capacity
        for page in queue:
            if page in region_by_page:
                continue
            if sizes[page] > remaining_capacity:
                seeds.append(page)
                continue
            region_by_page[page], remaining_capacity = (
                root,
                remaining_capacity - sizes[page],
            )
            queue += adjacency[page]
    columns = [
        pa.array(list(column), pa.int64())
        for column in (region_by_page.keys(), region_by_page.values())
    ]
    return pa.table(columns, ["id", "head"])
