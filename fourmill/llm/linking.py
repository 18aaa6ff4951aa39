"""Clustering of similar texts using locality-sensitive hashing (LSH) and exact verification.

The groups are identical to those from verifying every pair that shares a band, but pairs are never
materialized as rows. Texts are assigned to buckets (the ``meeting`` column), where each probe (the
``visitor`` column) is compared with the other texts. Comparisons run in tiles of bounded size,
which return only a spanning forest.

1. Compare each text with the most central text of its bands. This links most of a near-duplicate
   cluster in linear time, regardless of its size.
2. If a band still spans several groups, compare the texts outside its largest group with all the
   other texts in the band.
3. If there are many such texts, as with templated content, bucket them by their rarest shingles
   instead, some of which any two similar texts must share (see ``prefixes``).
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from fourmill.llm.components import union_find
from fourmill.llm.corpus import map_texts, slice_batches
from fourmill.llm.prefixes import (
    PAIRS_PER_SHINGLE,
    estimate_comparison_cost,
    build_prefix_keys,
)
from fourmill.llm.repeats import Occurrences, repeated_places
from fourmill.llm.tokens import (
    Ragged,
    flag_run_starts,
    mix64,
    odd_constants,
    concat_ranges,
)
from fourmill.operators.arrays import to_lists, to_matrix
from fourmill.operators.skew import Measured, compact, join_lookup
from fourmill.settings import PositiveIntSetting
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import release

register_module_by_value(__name__)

# A tile holds two blocks of texts with about this many shingles each.
SHINGLES_PER_BLOCK = PositiveIntSetting("spark.fourmill.shinglesPerBlock", 250_000)

# Per-row overhead, measured in shingles. Bounds the row count of a block of short texts.
_SHINGLES_PER_ROW = 200

# A bucket with more probes than this is considered skewed.
PROBES_PER_BUCKET = PositiveIntSetting("spark.fourmill.visitorsPerMeeting", 200)


@dataclass(frozen=True)
class Similarity(ABC):
    """A Jaccard threshold on shingle sets, with banded signatures to generate candidate pairs.

    Templated texts are bucketed by keys of up to ``longest_key`` rare passages. This affects
    performance but never drops a match.
    """

    threshold: float
    width: int
    bands: int
    rows: int
    longest_key: int = field(default=1, kw_only=True)

    # Whether enough shingles are unique to one text for their count to be useful in pruning pairs.
    has_rare_shingles: ClassVar[bool] = False

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.width, self.bands, self.rows) < 1:
            raise ValueError("the threshold must be in (0, 1], and all sizes positive")

    @abstractmethod
    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct 64-bit shingle hashes of each text in ascending order."""

    @abstractmethod
    def summarise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle count and its signature of ``bands * rows`` values.

        Unless ``has_rare_shingles`` is set, the count only sizes tasks and may include duplicates.
        """

    def screen(self, sets: Ragged) -> Callable[[np.ndarray], np.ndarray]:
        """Return a filter that selects the row pairs to verify. The default keeps all pairs."""
        return lambda pairs: pairs

    def reaches(self, shared, total):
        """Check ``shared / total >= threshold`` with exact arithmetic, on arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return shared * ratio.denominator >= total * ratio.numerator

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per text and band."""
        weighted = (signatures + np.uint64(1)) * odd_constants(
            self.bands * self.rows, seed=1
        )
        return mix64(weighted.reshape(-1, self.bands, self.rows).sum(axis=2))


def describe(
    df: DataFrame, similarity: Similarity, keep_text: bool = False
) -> DataFrame:
    """Map ``id, text`` to ``id, size, bands``, holding each text's shingle count and band keys."""

    def compute_bands(batch: pa.RecordBatch) -> list:
        sizes, signatures = similarity.summarise(batch["text"])
        keys = similarity.band_keys(signatures).view(np.int64)
        return [batch["id"], sizes, to_lists(keys)] + [batch["text"]] * keep_text

    schema = "id bigint, size bigint, bands array<bigint>" + ", text string" * keep_text
    return map_texts(df.select("id", "text"), compute_bands, schema)


def find_shared_bands(profiles: Measured, similarity: Similarity) -> DataFrame:
    """Return ``id, starts, lengths``: the runs of band indices where a text matches another."""

    def read_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[Occurrences]:
        for batch in batches:
            bands = Ragged.from_arrow(batch["bands"])
            ids = batch["id"].to_numpy()[bands.rows]
            yield Occurrences(ids, bands.places, bands.values.view(np.uint64))

    keys = profiles.frame.where("size > 0").select("id", "bands")
    return repeated_places(keys, read_bands, profiles.rows * similarity.bands).drop(
        "n_places"
    )


def cluster_similar_texts(df: DataFrame, similarity: Similarity) -> DataFrame:
    """Label each row with ``component``, the smallest id in its connected component.

    The input must be a materialized table of ``id, text`` with unique ids and at least one shingle
    per text. The ``text`` column is dropped from the result.
    """
    distinct_texts = df.groupBy("text").agg(F.min("id").alias("id"))
    texts = compact(describe(distinct_texts, similarity, keep_text=True))
    members = _band_members(texts, similarity)
    pivot_buckets = _bucket_by_pivot(members)
    groups = _link(pivot_buckets, texts, similarity)
    buckets = _bucket_by_largest_group(members.withColumn("early", lit(True)), groups)
    buckets = _refine_skewed_buckets(buckets, texts, groups, similarity)
    if buckets.rows:
        groups = _link(buckets, texts, similarity, groups)
    digest = unhex(sha2("text", 256)).substr(1, 16).alias("digest")
    components = compact(
        _with_component(texts.frame.select("id", digest), groups).drop("id")
    )
    release(texts.frame, members, pivot_buckets.frame, buckets.frame, groups)
    return join_lookup(df.select("*", digest).drop("text"), components, "digest").drop(
        "digest"
    )


def _with_component(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _band_members(texts: Measured, similarity: Similarity) -> DataFrame:
    """Return ``band, id, size, pivot`` for the texts that could have a match within a band.

    Shingles unique to one text (counted in ``own``) add to every union and to no intersection.
    This prunes most texts that only share a passage, without comparing them. The pivot of a band
    is the text with the fewest such shingles.
    """
    runs_expr = (
        "zip_with(starts, lengths, (start, length) -> slice(bands, start + 1, length))"
    )
    profiles = texts.frame.join(find_shared_bands(texts, similarity), "id")
    profiles = profiles.selectExpr(
        "id", "size", f"flatten({runs_expr}) AS bands", "0L AS own"
    )
    if similarity.has_rare_shingles:
        reader = partial(_shingle_occurrences, similarity)
        n_shingles = texts.frame.agg(F.sum("size")).first()[0] or 0
        profiles = (
            profiles.join(
                repeated_places(texts.frame.select("id", "text"), reader, n_shingles),
                "id",
            )
            .where(similarity.reaches(col("n_places"), col("size")))
            .selectExpr("id", "size", "bands", "size - n_places AS own")
        )
    profiles = compact(profiles).frame
    members = profiles.select("id", "size", "own", explode("bands").alias("band"))
    pivots = members.groupBy("band").agg(
        F.min(struct("own", "id", "size")).alias("pivot"), count("*").alias("members")
    )
    pivots = compact(pivots.where("members > 1").drop("members"))
    can_match = similarity.reaches(expr("size - own"), expr("size + pivot.own"))
    members = join_lookup(members, pivots, "band").where(
        can_match | expr("id = pivot.id")
    )
    members = compact(members.select("band", "id", "size", "pivot")).frame
    release(profiles, pivots.frame)
    return members


def _shingle_occurrences(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[Occurrences]:
    for batch in slice_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        yield Occurrences(batch["id"].to_numpy()[sets.rows], sets.places, sets.values)


def _bucket_by_pivot(members: DataFrame) -> Measured:
    """Assign each text to the bucket of its most central pivot, which serves as the probe.

    Ties go to the pivot that represents more of the text's bands.
    """
    candidates = members.where("id != pivot.id").groupBy("id", "size", "pivot").count()
    best_pivot = expr("min(struct(pivot.own, -count, pivot)).pivot").alias("pivot")
    assignments = candidates.groupBy("id", "size").agg(best_pivot)
    text_and_pivot = (
        "inline(array(struct(id, size), struct(pivot.id AS id, pivot.size AS size)))"
    )
    buckets = assignments.selectExpr("pivot.id AS meeting", text_and_pivot).distinct()
    return compact(
        buckets.selectExpr("*", "id AS component", "id = meeting AS visitor")
    )


def _bucket_by_largest_group(members: DataFrame, groups: DataFrame) -> Measured:
    """Bucket each band that spans several groups by its largest group, with other texts as probes.

    Two texts only need to be compared through a band in which at least one of them is ``early``.
    """
    members = compact(_with_component(members.drop("pivot"), groups)).frame
    counts = members.groupBy("band", "component").agg(
        expr("count(*) n"), expr("any(early) e")
    )
    split_bands = compact(
        counts.groupBy("band")
        .agg(
            expr("min(struct(-n, component, e)) leader"),
            expr("count(*) > 1 AND any(e) open"),
        )
        .where("open")
        .selectExpr("band", "leader.component AS meeting", "leader.e AS led_early")
    )
    grouped = join_lookup(members, split_bands, "band").groupBy(
        "meeting", "id", "size", "component"
    )
    is_probe = expr("any(component != meeting AND (early OR led_early)) AS visitor")
    buckets = compact(grouped.agg(is_probe))
    release(members, split_bands.frame)
    return buckets


def _refine_skewed_buckets(
    meetings: Measured, texts: Measured, groups: DataFrame, similarity: Similarity
) -> Measured:
    """Rebucket the texts in skewed buckets by rare shingles if that lowers the estimated cost.

    This helps with templated texts, but not with texts made up entirely of common shingles. The
    resulting groups are the same either way.
    """
    members = meetings.frame
    sizes = members.groupBy("meeting").agg(
        expr("count_if(visitor) AS v"), expr("count(*) AS n")
    )
    skewed = sizes.where(col("v") > PROBES_PER_BUCKET.of(groups.sparkSession))
    n_pairs = skewed.selectExpr("sum(double(v) * n)").first()[0]
    if not n_pairs:
        return meetings
    with ExitStack() as stack:
        skewed = compact(skewed.select("meeting"))
        ids = compact(
            join_lookup(members, skewed, "meeting").select("id", "size").distinct()
        )
        stack.callback(release, skewed.frame, ids.frame)
        if not _pays(
            n_pairs, PAIRS_PER_SHINGLE * ids.frame.agg(F.sum("size")).first()[0]
        ):
            return meetings
        prefixes = build_prefix_keys(
            join_lookup(texts.frame, ids.pick("id"), "id"), similarity
        )
        stack.callback(release, prefixes)
        if not _pays(n_pairs, estimate_comparison_cost(prefixes)):
            return meetings
        refined = _bucket_by_largest_group(prefixes, groups).frame
        unskewed = _prune_resolved_pairs(
            join_lookup(members, skewed, "meeting", "left_anti"), ids
        )
        stack.callback(release, refined, unskewed, members)
        return compact(
            unskewed.unionByName(refined.withColumn("meeting", xxhash64("meeting")))
        )


def _prune_resolved_pairs(members: DataFrame, settled: Measured) -> DataFrame:
    """Return the buckets still needed when pairs of ``settled`` texts are compared elsewhere.

    If a bucket has fewer texts outside ``settled`` than probes, those texts become its probes.
    """
    flagged = join_lookup(members, settled.pick("id", settled="size"), "id", "left")
    counts = expr("count_if(settled IS NULL) AS others"), expr(
        "count_if(visitor) AS visitors"
    )
    unresolved = compact(flagged.groupBy("meeting").agg(*counts).where("others > 0"))
    is_probe = expr("if(others < visitors, settled IS NULL, visitor)")
    remaining = join_lookup(flagged, unresolved, "meeting").withColumn(
        "visitor", is_probe
    )
    remaining = compact(remaining.select(*members.columns)).frame
    release(unresolved.frame)
    return remaining


def _pays(savings: float, cost: float | None) -> bool:
    return savings > (cost or 0)


def _link(
    meetings: Measured,
    texts: Measured,
    similarity: Similarity,
    known: DataFrame | None = None,
) -> DataFrame:
    """Compare each bucket's probes with its texts and return the groups, merged with ``known``.

    A large bucket is split into a grid of tiles. Every text is replicated down one column, and
    every probe is also replicated across one row.
    """
    block_size = SHINGLES_PER_BLOCK.of(texts.frame.sparkSession)
    block_fraction = least((col("size") + _SHINGLES_PER_ROW) / block_size, lit(1))
    grids = meetings.frame.groupBy("meeting").agg(
        ceil(F.sum(block_fraction)).alias("columns"),
        ceil(F.sum(when(col("visitor"), block_fraction))).alias("rows"),
    )
    cells_expr = """array_union(
        transform(sequence(0L, rows - 1), r -> r * columns + pmod(xxhash64(id), columns)),
        IF(visitor,
           transform(sequence(0L, columns - 1), c -> pmod(xxhash64(id, 1), rows) * columns + c),
           array()))"""
    grids = compact(grids.where("columns > 1"))
    probe_expr = "visitor AND cell DIV columns = pmod(xxhash64(id, 1), rows) AS visitor"
    tiles = compact(
        join_lookup(meetings.frame, grids, "meeting", "left")
        .fillna(1, ["columns", "rows"])
        .withColumn("cell", explode(expr(cells_expr)))
        .selectExpr("id", "xxhash64(meeting, cell) AS tile", probe_expr, "component")
    )
    # Tile assignments are the skewed side of a shuffle join, since one probe can be in many tiles.
    facts, lookup = (
        (texts.frame, tiles) if tiles.fits_broadcast else (tiles.frame, texts)
    )
    edges = (
        join_lookup(facts, lookup, "id")
        .drop("id", "size")
        .repartition("tile")
        .sortWithinPartitions("tile", desc("visitor"))
        .mapInArrow(partial(_link_tiles, similarity), "id bigint, component bigint")
    )
    groups = union_find(edges if known is None else known.union(edges))
    release(grids.frame, tiles.frame, *filter(None, [known]))
    return groups


def _link_tiles(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows at tile boundaries and yield edges, processing small tiles together."""
    pending = []
    for batch in slice_batches(batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or (pending and pending[-1]["tile"][0].as_py() != tiles[0]):
            yield _build_spanning_forest(
                similarity, [*pending, batch[:last_tile_start]]
            )
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield _build_spanning_forest(similarity, pending)


def _build_spanning_forest(
    similarity: Similarity, batches: list[pa.RecordBatch]
) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the similar texts in each tile.

    Iteration n compares the n-th probe of every tile with the later rows not yet in its component.
    """
    table = pa.Table.from_batches(batches).combine_chunks()
    tiles = table["tile"].to_numpy()
    components = table["component"].to_numpy()
    sets = similarity.shingle_sets(table["text"].chunk(0))
    keys = to_matrix(table["bands"])
    sizes = sets.lengths
    prefilter = similarity.screen(sets)
    _, labels = np.unique(
        np.column_stack([tiles, components]), axis=0, return_inverse=True
    )
    probes = np.flatnonzero(flag_run_starts(tiles))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    is_probe = table["visitor"].to_numpy()
    while len(probes := probes[is_probe[probes]]):
        n_pairs = tile_ends[probes] - probes - 1
        pairs = np.column_stack(
            [np.repeat(probes, n_pairs), concat_ranges(probes + 1, n_pairs)]
        )
        pairs = pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]]
        probes = np.unique(pairs[:, 0]) + 1
        pairs = pairs[(keys[pairs[:, 0]] == keys[pairs[:, 1]]).any(axis=1)]
        pairs = pairs[
            similarity.reaches(sizes[pairs].min(axis=1), sizes[pairs].max(axis=1))
        ]
        if len(pairs):
            pairs = prefilter(pairs)
            overlap = np.array(
                [_intersection_size(sets, a, b) for a, b in pairs.tolist()], np.int64
            )
            pairs = pairs[
                similarity.reaches(overlap, sizes[pairs].sum(axis=1) - overlap)
            ]
            label_map = np.arange(len(labels))
            label_map[labels[pairs[:, 1]]] = labels[pairs[:, 0]]
            labels = label_map[labels]
    min_component = np.full(len(labels), components.max())
    np.minimum.at(min_component, labels, components)
    edges = np.unique(np.column_stack([components, min_component[labels]]), axis=0)
    edges = edges[edges[:, 0] != edges[:, 1]]
    return pa.record_batch({"id": edges[:, 0], "component": edges[:, 1]})


def _intersection_size(sets: Ragged, a: int, b: int) -> int:
    values, offsets = sets
    left = values[offsets[a] : offsets[a + 1]]
    right = values[offsets[b] : offsets[b + 1]]
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
