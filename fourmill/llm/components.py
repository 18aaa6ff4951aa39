"""Connected components of an edge list, computed with distributed union-find."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from fourmill.operators.skew import compact, join_lookups
from fourmill.sources.scratch import release


def union_find(links: DataFrame) -> DataFrame:
    """Return ``id, component`` for each id that the two-column ``links`` connect to a smaller id.

    The component is the smallest reachable id. In each iteration, a node takes its smallest
    neighbour as its parent and is relinked to its grandparent (path halving), while its other
    neighbours are linked to the parent. The edge count never grows, no step collects a whole
    component, and a chain of n nodes converges in about log n iterations.
    """
    endpoints = greatest(*links.columns).alias("id"), least(*links.columns).alias("up")
    edges = compact(links.select(*endpoints).where("id != up")).frame
    while True:
        parents = compact(edges.groupBy("id").agg(F.min("up").alias("component")))
        lookups = {"id": parents, "up": parents.pick(up="id", above="component")}
        src = when(col("up") == col("component"), col("id")).otherwise(col("component"))
        dst = coalesce("above", "up")
        updated_edges = join_lookups(edges, lookups, "left").select(
            greatest(src, dst).alias("id"),
            least(src, dst).alias("up"),
            expr("up != component OR above IS NOT NULL").alias("moved"),
        )
        if updated_edges.where("moved").isEmpty():
            release(edges)
            return parents.frame
        previous_edges = edges
        edges = compact(updated_edges.where("id != up").drop("moved")).frame
        release(previous_edges, parents.frame)
