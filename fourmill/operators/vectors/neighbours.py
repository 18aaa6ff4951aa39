"""Exact nearest-neighbour and fixed-radius joins by Euclidean distance.

Neither side is broadcast and candidate pairs are only generated within tasks, so both sides can
be large.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField, StructType

from fourmill.operators.arrays import lists_by_row, to_matrix
from fourmill.operators.ranking import first_k_per_group, nearest_k_per_group
from fourmill.operators.vectors.blocks import Block, places
from fourmill.operators.vectors.cells import Cells
from fourmill.operators.vectors.kdtree import KdTree
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import checkpoint

register_module_by_value(__name__)

_ROUTING_COLUMNS = ("features", "space", "cell", "shard", "radius")
_ROUTES_SCHEMA = "at_border boolean, features array<double>, other_cells array<int>"
_COUNT_BATCH_SIZE = 8192


class NeighbourIndex:
    """Distributed k-nearest-neighbour index that supports any number of queries.

    Points and queries must have finite ``features`` of equal length. Their other columns are passed
    through to the result and must have distinct names. Distance ties are broken by the points'
    ``tiebreak_cols``. With multiple ``spaces``, both sides need a ``space`` column and a query only
    matches points in the same space.
    """

    def __init__(
        self,
        points_df: DataFrame,
        k: int,
        tiebreak_cols: Sequence[str] = ("neighbour_id",),
        spaces: int = 1,
        cell_size: int | None = None,
        seed: int = 0,
    ):
        self.k, self.tiebreak = k, list(tiebreak_cols)
        # Only the first k duplicates of a vector can appear in any result. Dropping the rest keeps
        # the search exact and avoids skew, since identical vectors cannot be split across cells.
        candidates_df = first_k_per_group(
            _with_space(points_df), ["space", "features"], tiebreak_cols, k
        )
        self.cells = Cells(candidates_df.drop("place"), spaces, k, cell_size, seed)

    def search(self, queries_df: DataFrame, vote: str | None = None) -> DataFrame:
        """Return the ``k`` nearest points per query, with ``distance`` and rank (``place``).

        Queries must have a unique ``id``. Each searches its home cell first, and is then routed
        only to other cells within the distance of its k-th neighbour there. Only these boundary
        queries need their results merged.

        If ``vote`` names a point column, a query skips other cells once more than half of its ``k``
        neighbours are guaranteed to share a value in it. The rest may then not be the true nearest.
        """
        schema = self._schema(queries_df)
        if not self.cells.has_borders:
            return self._match(self._at_home(queries_df), schema)
        routed_schema = StructType([*schema, *StructType.fromDDL(_ROUTES_SCHEMA)])
        assigned_df = checkpoint(self._at_home(queries_df))
        home_matches_df = checkpoint(
            self._match(assigned_df, routed_schema, self.cells.tree, vote=vote)
        )
        probes_df = home_matches_df.selectExpr(
            *_payload_schema(queries_df.schema).names,
            "features",
            "distance AS radius",
            "explode(other_cells) AS cell",
        )
        other_matches_df = self._match(probes_df, schema)
        candidates_df = (
            home_matches_df.where("at_border")
            .select(*schema.names)
            .union(other_matches_df)
        )
        merged_df = nearest_k_per_group(
            candidates_df, ["id"], "distance", self.tiebreak, self.k
        )
        return merged_df.union(
            home_matches_df.where("NOT at_border").select(*schema.names)
        )

    def search_own_cell(self, queries_df: DataFrame) -> DataFrame:
        """Search only each query's home cell, in one pass. Approximate near cell boundaries."""
        limit = 2 * self.cells.wanted_size
        return self._match(
            self._at_home(queries_df), self._schema(queries_df), search_limit=limit
        )

    def _at_home(self, queries_df: DataFrame) -> DataFrame:
        return self.cells.locate(_with_space(queries_df)).withColumn(
            "radius", lit(np.inf)
        )

    def _schema(self, queries_df: DataFrame) -> StructType:
        fields = [
            *_payload_schema(queries_df.schema),
            *_payload_schema(self.cells.points.schema),
        ]
        return StructType(fields).add("distance", "double").add("place", "integer")

    def _match(
        self,
        probes_df: DataFrame,
        schema: StructType,
        tree: KdTree | None = None,
        search_limit: int | None = None,
        vote: str | None = None,
    ) -> DataFrame:
        k, tiebreak_cols = self.k, self.tiebreak

        def search_cell(queries: pa.Table, points: pa.Table) -> pa.Table:
            return _nearest_in_cell(
                queries, points, k, tiebreak_cols, tree, search_limit, vote
            )

        return self.cells.match(probes_df, search_cell, schema)


def count_within_radius(
    queries_df: DataFrame, points_df: DataFrame, radius: float
) -> DataFrame:
    """Count the points per label within ``radius`` of each query, as ``id, label, votes``.

    Duplicate points are pre-aggregated and tasks return counts, so pairs are never shuffled.
    """
    cells = Cells(_with_space(points_df.groupBy("features", "label").count()))
    probes_df = cells.within(_with_space(queries_df.select("id", "features")), radius)
    schema = StructType([queries_df.schema["id"], points_df.schema["label"]]).add(
        "votes", "long"
    )
    counts_df = cells.match(
        probes_df, lambda probes, points: _count_in_cell(probes, points, radius), schema
    )
    return counts_df.groupBy("id", "label").agg(F.sum("votes").alias("votes"))


def _with_space(df: DataFrame) -> DataFrame:
    space = col("space").cast("int") if "space" in df.columns else lit(0)
    return df.withColumns(
        {"space": space, "features": expr("cast(features AS array<double>)")}
    )


def _payload_schema(schema: StructType) -> StructType:
    payload_fields = (field for field in schema if field.name not in _ROUTING_COLUMNS)
    return StructType(
        [StructField(field.name, field.dataType) for field in payload_fields]
    )


def _take_payload_rows(table: pa.Table, rows: np.ndarray) -> dict[str, pa.ChunkedArray]:
    return {
        name: table[name].take(rows)
        for name in table.column_names
        if name not in _ROUTING_COLUMNS
    }


def _nearest_in_cell(
    probes: pa.Table,
    points: pa.Table,
    k: int,
    tiebreak_cols: list[str],
    tree: KdTree | None,
    search_limit: int | None,
    vote: str | None,
) -> pa.Table:
    """Find the ``k`` nearest points within a cell, returning one row per probe and neighbour.

    If the cell ``tree`` is given, each probe's farthest match also lists the other cells to search.
    """
    if not probes.num_rows or not points.num_rows:
        return pa.table({})
    points = points.sort_by([(name, "ascending") for name in tiebreak_cols])
    queries = to_matrix(probes["features"])
    block = Block(to_matrix(points["features"]), k, search_limit)
    query_rows, point_rows, distances = block.nearest(
        queries, probes["radius"].to_numpy(), k
    )
    columns = _take_payload_rows(probes, query_rows) | _take_payload_rows(
        points, point_rows
    )
    columns.update(distance=distances, place=places(query_rows).astype(np.int32))
    if tree is not None:
        # A cell holds at least k points unless it is the only cell in its space.
        farthest = (
            np.searchsorted(query_rows, np.arange(len(queries)), side="right") - 1
        )
        spaces = probes["space"].to_numpy()
        home_cell = probes["cell"][0].as_py()
        overlap_rows, overlap_cells = tree.touched(queries, distances[farthest], spaces)
        needs_routing = overlap_cells != home_cell
        if vote is not None:
            radii = distances[farthest]
            deciding_votes = _find_deciding_votes(query_rows, columns[vote], k)
            radii[query_rows[deciding_votes]] = distances[deciding_votes]
            vote_rows, vote_cells = tree.touched(queries, radii, spaces)
            needs_routing &= np.isin(overlap_rows, vote_rows[vote_cells != home_cell])
        route_rows = farthest[overlap_rows[needs_routing]]
        null_mask = ~np.isin(np.arange(len(query_rows)), route_rows)
        columns["at_border"] = np.isin(query_rows, overlap_rows[needs_routing])
        columns["features"] = probes["features"].take(
            pa.array(query_rows, mask=null_mask)
        )
        columns["other_cells"] = lists_by_row(
            route_rows, overlap_cells[needs_routing], len(query_rows)
        )
    return pa.table(columns)


def _find_deciding_votes(
    query_rows: np.ndarray, votes: pa.ChunkedArray, k: int
) -> np.ndarray:
    """Return the indices of the neighbours whose vote completes a majority of ``k``.

    Neighbours must be sorted by query and distance.
    """
    codes = votes.combine_chunks().dictionary_encode("encode").indices.to_numpy()
    group_keys = query_rows * len(query_rows) + codes
    order = np.argsort(group_keys, kind="stable")
    return order[places(group_keys[order]) == k // 2 + 1]


def _count_in_cell(probes: pa.Table, points: pa.Table, radius: float) -> pa.Table:
    if not probes.num_rows or not points.num_rows:
        return pa.table({})
    block = Block(to_matrix(points["features"]))
    labels = points["label"].combine_chunks().dictionary_encode()
    codes = labels.indices.to_numpy()
    weights = points["count"].to_numpy()
    totals = []
    for batch in probes.to_batches(_COUNT_BATCH_SIZE):
        rows, matched_codes, votes = block.tally(
            to_matrix(batch["features"]), radius, codes, weights
        )
        leaf_counts = pa.table({"row": rows, "code": matched_codes, "votes": votes})
        counts = leaf_counts.group_by(["row", "code"], use_threads=False).aggregate(
            [("votes", "sum")]
        )
        ids = batch["id"].take(counts["row"])
        label_values = labels.dictionary.take(counts["code"])
        totals.append(
            pa.table({"id": ids, "label": label_values, "votes": counts["votes_sum"]})
        )
    return pa.concat_tables(totals)
