"""Exact k-nearest-neighbour search for high-dimensional vectors, where k-d trees prune poorly.

Queries are partitioned into bands and points into columns, both ordered by pivot cell. Each tile
keeps one band in memory and streams one column. A query is therefore replicated at most once per
column, regardless of the number of cells, and the grid shape is chosen to minimise shuffled rows.

The first pass searches each query's home cell to get a search radius. The second pass uses the
pivot bounds to route queries only to columns, and points only to bands, that may hold a match
within that radius.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from fourmill.operators.arrays import (
    lists_by_row,
    positions_by_value,
    group_consecutive_rows,
    to_matrix,
)
from fourmill.operators.ranking import first_k_per_group, nearest_k_per_group
from fourmill.operators.sampling import hash_sample
from fourmill.operators.skew import join_lookup, materialize_and_measure
from fourmill.operators.vectors.blocks import Block, places
from fourmill.operators.vectors.pivots import Pivots
from fourmill.settings import POINTS_PER_CELL, estimate_partitions
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import materialize, release

register_module_by_value(__name__)

log = logging.getLogger(__name__)

MAX_PIVOTS = 1024
_SAMPLES_PER_PIVOT = 16

# Per-tile limits, in multiples of ``POINTS_PER_CELL``: maximum queries held in memory, maximum
# points streamed, and minimum query-point pairs needed to justify a separate tile.
_HELD, _STREAMED, _LEAST_PAIRS = 4, 64, 50

_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class _Side:
    """Per-cell row counts and min/max pivot distances for the query or point side of the grid."""

    counts: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    strips: int = 1

    @classmethod
    def of(cls, assigned_df: DataFrame, num_cells: int) -> "_Side":
        counts, (min_dists, max_dists) = np.zeros(num_cells, np.int64), np.full(
            (2, num_cells), np.nan
        )
        cell_stats_df = assigned_df.groupBy("cell").agg(
            F.count("*"), F.min("gap"), F.max("gap")
        )
        for cell, *stats in cell_stats_df.collect():
            counts[cell], min_dists[cell], max_dists[cell] = stats
        return cls(counts, min_dists, max_dists)

    @property
    def total(self) -> int:
        return max(int(self.counts.sum()), 1)

    @property
    def strip_size(self) -> int:
        return -(-self.total // self.strips)

    def strip(self) -> Column:
        """Return each row's strip (band or column), salting large cells across several strips."""
        cell_ranges = zip(np.cumsum(self.counts) - self.counts, self.counts)
        ranges_sql = ", ".join(
            f"struct({offset}L AS first, {count}L AS count)"
            for offset, count in cell_ranges
        )
        cell_sql = f"array({ranges_sql})[cell]"
        return expr(
            f"({cell_sql}.first + pmod(dice, {cell_sql}.count)) DIV {self.strip_size}"
        )

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) cell indices of each strip."""
        cell_ends = np.cumsum(self.counts)
        strip_starts = np.arange(self.strips) * self.strip_size
        end_indices = np.searchsorted(
            cell_ends - self.counts, strip_starts + self.strip_size
        )
        return np.searchsorted(cell_ends, strip_starts, side="right"), end_indices


class GridIndex:
    """Distributed k-nearest-neighbour index for high-dimensional points.

    Input and output columns match ``NeighbourIndex``. ``work`` accumulates metrics across
    searches: tiles, replicated queries and points, and distance computations.
    """

    def __init__(
        self,
        points_df: DataFrame,
        k: int,
        tiebreak_cols: Sequence[str] = ("neighbour_id",),
    ):
        self.k = k
        self.tiebreak = list(tiebreak_cols)
        self.work = Counter()
        # Only the first k duplicates of a vector can appear in any result.
        candidates_df = first_k_per_group(
            points_df, ["features"], tiebreak_cols, k
        ).drop("place")
        materialized = materialize_and_measure(
            _pack_payload(candidates_df, "point"), materialize
        )
        num_pivots = max(
            1,
            min(
                MAX_PIVOTS, math.isqrt(materialized.rows), materialized.rows // (4 * k)
            ),
        )
        sample = hash_sample(
            materialized, num_pivots * _SAMPLES_PER_PIVOT, "point"
        ).select("features")
        sample = to_matrix(sample.toArrow()["features"])
        self.pivots = Pivots.fit(
            sample if materialized.rows else np.zeros((1, 1)), num_pivots
        )
        self.points = self._located(materialized.frame)
        self._columns = _Side.of(self.points, len(self.pivots))
        release(materialized.frame)

    def search(self, queries_df: DataFrame) -> DataFrame:
        """Return the ``k`` nearest points per query ``id``, with ``distance`` and ``place``."""
        spark = queries_df.sparkSession
        queries_df = queries_df if self._columns.counts.any() else queries_df.limit(0)
        assigned_df = self._located(_pack_payload(queries_df, "query"))
        query_side = _Side.of(assigned_df, len(self.pivots))
        cell_size = POINTS_PER_CELL.of(spark)
        num_pairs = query_side.total * self._columns.total
        target_tiles = estimate_partitions(spark, num_pairs, _LEAST_PAIRS * cell_size)
        height, width = grid_shape(
            query_side.total, self._columns.total, target_tiles, cell_size
        )
        band = replace(query_side, strips=height).strip()
        queries_df = assigned_df.withColumns({"band": band, "radius": lit(math.inf)})
        search_pass = _Visit(
            self.pivots, replace(self._columns, strips=width), self.k, self.tiebreak
        )
        if height * width == 1:
            result_df = self._visit(search_pass, queries_df, 1)
        else:
            home_matches_df = self._visit(
                replace(search_pass, away=False), queries_df, height * width
            )
            radii_df = home_matches_df.where(f"place = {self.k}").selectExpr(
                "id", "distance AS radius"
            )
            queries_df = queries_df.drop("radius").join(
                radii_df, expr("query.id = id"), "left"
            )
            queries_df = queries_df.withColumn(
                "radius", coalesce("radius", lit(math.inf))
            )
            queries_df = materialize(queries_df)
            result_df = self._visit(
                replace(search_pass, home=False),
                queries_df,
                height * width,
                home_matches_df,
            )
            release(home_matches_df, queries_df)
        release(assigned_df)
        self.work.update(tiles=height * width)
        log.info("searched %d by %d tiles: %s", height, width, dict(self.work))
        return result_df

    def _located(self, packed_df: DataFrame) -> DataFrame:
        pivots = self.pivots

        @arrow_udf("struct<cell: int, gap: double>")
        def assign_cell(features: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                pivots.locate(to_matrix(features)), ["cell", "gap"]
            )

        home_cell = assign_cell.asNondeterministic()("features").alias("home")
        assigned_df = packed_df.select(
            "*", xxhash64(*packed_df.columns).alias("dice"), home_cell
        )
        return materialize(assigned_df.select(*packed_df.columns, "dice", "home.*"))

    def _visit(
        self,
        search_pass: "_Visit",
        queries_df: DataFrame,
        num_tiles: int,
        previous_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run one search pass, merge it with ``previous_df`` and keep the top k per query."""

        @arrow_udf("array<int>")
        def route_to_columns(
            features: pa.Array, cell: pa.Array, radius: pa.Array
        ) -> pa.Array:
            batch = pa.record_batch(
                {"features": features, "cell": cell, "radius": radius}
            )
            return pa.concat_arrays(
                [search_pass.columns_of(chunk) for chunk in _slice_batches([batch])]
            )

        points_df = self.points.withColumn("column", search_pass.columns.strip())
        if num_tiles == 1:
            probes_df = queries_df.withColumn("column", lit(0))
            points_df = points_df.selectExpr("*", "0 band")
        else:
            probes_df = queries_df.withColumn(
                "column", explode(route_to_columns("features", "cell", "radius"))
            )
            bounds_df = (
                queries_df.select("features", "cell", "radius", "band")
                .mapInArrow(
                    search_pass.rings_of_bands,
                    "band bigint, cell int, near double, far double",
                )
                .groupBy("band", "cell")
                .agg(F.min("near").alias("near"), F.max("far").alias("far"))
            )
            points_df = join_lookup(points_df, bounds_df, "cell").where(
                "gap BETWEEN near AND far"
            )
        tile_sql = f"int(band * {search_pass.columns.strips} + column) AS tile"
        probes_df = probes_df.selectExpr(
            tile_sql, "-1 AS cell", "cell AS home", "features", "radius", "query"
        )
        points_df = points_df.selectExpr(tile_sql, "cell", "gap", "features", "point")
        schema = StructType([probes_df.schema["query"], points_df.schema["point"]])
        schema = schema.add("distance", "double")
        create_accumulator = queries_df.sparkSession.sparkContext.accumulator
        counters = {
            name: create_accumulator(0)
            for name in ("query_copies", "point_copies", "distances")
        }
        matches_df = (
            probes_df.unionByName(points_df, allowMissingColumns=True)
            .repartitionById(num_tiles, "tile")
            .sortWithinPartitions("tile", "cell", "gap")
            .mapInArrow(lambda batches: search_pass.search(batches, counters), schema)
            .select("query.*", "point.*", "distance")
        )
        matches_df = (
            matches_df
            if previous_df is None
            else matches_df.union(previous_df.drop("place"))
        )
        top_k_df = materialize(
            nearest_k_per_group(matches_df, ["id"], "distance", self.tiebreak, self.k)
        )
        self.work.update({name: counter.value for name, counter in counters.items()})
        return top_k_df


def grid_shape(
    num_queries: int, num_points: int, target_tiles: int, cell_size: int
) -> tuple[int, int]:
    """Return band and column counts for about ``target_tiles`` tiles, or more to cap tile size.

    Queries are replicated per column and points per band, so square tiles minimise replication.
    """
    ideal_bands = min(
        round(math.sqrt(target_tiles * num_queries / num_points)), target_tiles
    )
    num_bands = max(ideal_bands, math.ceil(num_queries / (_HELD * cell_size)))
    return num_bands, max(
        target_tiles // num_bands, math.ceil(num_points / (_STREAMED * cell_size))
    )


def _pack_payload(df: DataFrame, payload_col: str) -> DataFrame:
    payload = struct(*df.drop("features").columns).alias(payload_col)
    return df.select(col("features").cast("array<double>"), payload)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield batch.slice(start, _ROW_BATCH_SIZE)


@dataclass(frozen=True)
class _Visit:
    """Executor-side search pass over home cells (``home``), other cells (``away``), or both."""

    pivots: Pivots
    columns: _Side
    k: int
    tiebreak: list[str]
    home: bool = True
    away: bool = True

    def columns_of(self, queries: pa.RecordBatch) -> pa.Array:
        """Return, for each query, the grid columns that contain one of its candidate cells."""
        prefix_sums = np.pad(self._wanted(queries)[0].cumsum(axis=1), [(0, 0), (1, 0)])
        starts, ends = self.columns.spans()
        rows, columns = np.nonzero(prefix_sums[:, ends] > prefix_sums[:, starts])
        return lists_by_row(rows, columns.astype(np.int32), len(queries))

    def rings_of_bands(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the range of pivot distances that candidate points can have, per band and cell."""
        for queries in _slice_batches(batches):
            is_candidate, lower, upper = self._wanted(queries)
            lower[~is_candidate], upper[~is_candidate], band_bounds = (
                np.inf,
                -np.inf,
                [],
            )
            for band, rows in positions_by_value(queries["band"].to_numpy()):
                cells = np.flatnonzero(is_candidate[rows].any(axis=0)).astype(np.int32)
                bounds = lower[rows].min(axis=0)[cells], upper[rows].max(axis=0)[cells]
                band_bounds.append((np.full(len(cells), band), cells, *bounds))
            columns = [np.concatenate(column) for column in zip(*band_bounds)]
            yield pa.record_batch(columns, ["band", "cell", "near", "far"])

    def search(
        self, batches: Iterable[pa.RecordBatch], counters: dict[str, Accumulator]
    ) -> Iterator[pa.RecordBatch]:
        """Search each tile. Expects its queries first (cell -1), then its points sorted by cell."""
        for _, tile_batches in group_consecutive_rows(batches, "tile"):
            cell_groups = group_consecutive_rows(tile_batches, "cell")
            first_cell, first_batches = next(cell_groups)
            if first_cell < 0:
                queries = pa.Table.from_batches(first_batches)
                counters["query_copies"].add(len(queries))
                yield from self._search_tile(queries, cell_groups, counters)

    def _wanted(
        self, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        home_cells = queries["cell"].to_numpy()
        radii = queries["radius"].to_numpy().copy()
        vectors = to_matrix(queries["features"])
        unbounded = np.isinf(radii)
        # If the home cell has fewer than k points, any cell with at least k still bounds the radius.
        cell_radii = np.where(
            self.columns.counts >= self.k, self.columns.farthest, np.inf
        )
        radii[unbounded] = self.pivots.enclosing_radii(vectors[unbounded], cell_radii)
        lower, upper = self.pivots.rings(vectors, home_cells, radii)
        eligible = np.where(
            home_cells[:, None] == np.arange(len(self.pivots)), self.home, self.away
        )
        return (
            eligible
            & (lower <= self.columns.farthest)
            & (upper >= self.columns.nearest),
            lower,
            upper,
        )

    def _search_tile(
        self,
        queries: pa.Table,
        cell_groups: Iterable[tuple],
        counters: dict[str, Accumulator],
    ) -> Iterator[pa.RecordBatch]:
        """Compare each batch of points with the queries whose pivot distance bounds it overlaps.

        The bounds tighten from cell to cell as closer neighbours are found.
        """
        vectors = to_matrix(queries["features"])
        home_cells = queries["home"].to_numpy()
        top_k_dists = np.repeat(queries["radius"].to_numpy()[:, None], self.k, axis=1)
        matches = []
        for cell, point_batches in cell_groups:
            eligible_rows = np.flatnonzero(
                np.where(home_cells == cell, self.home, self.away)
            )
            query_args = (
                vectors[eligible_rows],
                home_cells[eligible_rows],
                top_k_dists[eligible_rows, -1],
            )
            lower, upper = map(
                np.ravel, self.pivots.rings(*query_args, slice(cell, cell + 1))
            )
            for points in _slice_batches(point_batches):
                pivot_dists = points["gap"].to_numpy()
                query_rows = eligible_rows[
                    (lower <= pivot_dists[-1]) & (upper >= pivot_dists[0])
                ]
                counters["point_copies"].add(len(points))
                counters["distances"].add(len(points) * len(query_rows))
                if len(query_rows):
                    matches.append(
                        self._nearer(vectors, top_k_dists, query_rows, points)
                    )
                if sum(map(len, matches)) > 2 * top_k_dists.size:
                    matches = [self._first_k(matches)]
        if matches:
            matches = self._first_k(matches)
            query_payloads = queries["query"].take(matches["row"])
            yield from matches.set_column(0, "query", query_payloads).to_batches()

    def _nearer(
        self,
        vectors: np.ndarray,
        top_k_dists: np.ndarray,
        query_rows: np.ndarray,
        points: pa.RecordBatch,
    ) -> pa.Table:
        """Return new top-k candidates for ``query_rows`` and update ``top_k_dists`` in place."""
        points = points.sort_by(self._tie_order())
        block = Block(to_matrix(points["features"]), self.k)
        rows, point_rows, distances = block.nearest(
            vectors[query_rows], top_k_dists[query_rows, -1], self.k
        )
        updated_rows, inverse = np.unique(query_rows[rows], return_inverse=True)
        new_dists = np.full((len(updated_rows), self.k), np.inf)
        new_dists[inverse, places(rows) - 1] = distances
        top_k_dists[updated_rows] = np.sort(
            np.hstack([top_k_dists[updated_rows], new_dists])
        )[:, : self.k]
        neighbours = points["point"].take(point_rows)
        return pa.table(
            {"row": query_rows[rows], "point": neighbours, "distance": distances}
        )

    def _first_k(self, matches: list[pa.Table]) -> pa.Table:
        sort_keys = [
            ("row", "ascending"),
            ("distance", "ascending"),
            *self._tie_order(),
        ]
        table = pa.concat_tables(matches).combine_chunks().sort_by(sort_keys)
        return table.filter(places(table["row"].to_numpy()) <= self.k)

    def _tie_order(self) -> list[tuple]:
        return [(pc.field("point", name), "ascending") for name in self.tiebreak]
