"""Detect benchmark contamination in training data using substitution-tolerant spaced seeds."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, monotonically_increasing_id

from fourmill.llm.corpus import map_texts, deduplicate_by_id
from fourmill.llm.tokens import (
    Ragged,
    Words,
    coverage_mask,
    mix64,
    odd_constants,
    find_true_runs,
)
from fourmill.operators.skew import compact, join_lookup
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import release

register_module_by_value(__name__)

# The Bloom filter of benchmark seeds uses 2**16 to 2**27 bits (at most 16 MB).
_FILTER_BITS = range(16, 28)
_BITS_PER_SEED = 128
_PROBE_SHIFTS = (0, 12, 24, 36)

_SEEDED_SCHEMA = "words array<bigint>, seeds array<struct<place: bigint, seed: bigint>>"

# Shorter items are still matched, but can easily occur by chance in uncontaminated text.
MIN_INFORMATIVE_WORDS = 5


@dataclass(frozen=True)
class Overlap:
    """Match criteria: ``window`` words of a benchmark item with at most ``substitutions`` changed.

    A shorter item must match in full, with proportionally fewer substitutions. Words are
    case-insensitive runs of letters and digits, or single characters in scripts without spaces.
    """

    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if self.window < 1 or not 0 <= self.substitutions <= max(self.window - 2, 0):
            raise ValueError(
                "a window needs a word, and two unchanged ones if any may change"
            )

    def for_length(self, length: int) -> "Overlap":
        """Return the match criteria for an item of ``length`` words."""
        width = min(length, self.window)
        return Overlap(
            width, min(self.substitutions * width // self.window, max(width - 2, 0))
        )

    @property
    def masks(self) -> list[tuple[int, ...]]:
        """The word offsets of each spaced seed. Every matching window is hit by at least one.

        Group a window's positions into residue classes modulo ``substitutions + 2``. At least two
        classes contain no substitution, and there is a mask for each distance between classes.
        """
        if not self.substitutions:
            return [tuple(range(self.window))]
        period = self.substitutions + 2
        period_starts = range(0, self.window - period + 1, period)
        return [
            tuple(start + offset for start in period_starts for offset in (0, distance))
            for distance in range(1, period)
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Find every matching alignment between a document and a benchmark item (``item_id, text``).

    A single scan hashes each document under all masks and keeps only excerpts around the seeds that
    pass a size-bounded Bloom filter of benchmark seeds. These are joined to the items' seeds, and
    the words around each hit are compared. There are no false negatives, and no text is shuffled.

    Returns ``doc_id, item_id, start, n_words, n_substituted``: the zero-based word offset of the
    matching windows in the document, how many words they cover and how many of those differ. Items
    are deduplicated by text, keeping the smallest id. See ``flag_contaminated`` for edge cases.
    """
    items = benchmark.groupBy("text").agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    items = map_texts(
        items,
        partial(_seed_benchmark_items, overlap),
        f"item_id bigint, {_SEEDED_SCHEMA}",
    )
    items = compact(items.withColumn("item", monotonically_increasing_id())).frame
    seeds = compact(items.selectExpr("item", "inline(seeds) AS (item_place, seed)"))
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds.frame, seeds.rows)
    )
    widths = (
        items.selectExpr(f"least(size(words), {overlap.window})").distinct().collect()
    )
    masks = {
        mask for (width,) in widths if width for mask in overlap.for_length(width).masks
    }
    excerpts = compact(
        map_texts(
            deduplicate_by_id(docs, "text"),
            partial(_extract_excerpts, overlap, sorted(masks), bloom),
            f"doc_id bigint, start bigint, {_SEEDED_SCHEMA}",
        )
    ).frame
    hits = join_lookup(
        excerpts.select("doc_id", "start", inline("seeds")), seeds, "seed"
    )
    alignments = hits.selectExpr(
        "doc_id", "start", "item", "int(place - item_place) AS shift"
    )
    alignments = compact(alignments.distinct()).frame
    item_words = compact(items.selectExpr("item", "item_id", "words AS item_words"))
    length_expr = (
        "least(size(words) - greatest(shift, 0), size(item_words) + least(shift, 0))"
    )
    matches = compact(
        join_lookup(alignments, item_words, "item")
        .join(excerpts, ["doc_id", "start"])
        .selectExpr(
            *("doc_id", "item_id", "size(item_words) AS item_length"),
            "start + greatest(shift, 0) AS start",
            f"slice(words, 1 + greatest(shift, 0), {length_expr}) AS words",
            f"slice(item_words, 1 - least(shift, 0), {length_expr}) AS item_words",
        )
        .mapInArrow(
            partial(_verify_overlaps, overlap),
            "doc_id bigint, item_id bigint, start bigint, n_words bigint, n_substituted bigint",
        )
    )
    release(items, seeds.frame, excerpts, alignments, item_words.frame)
    return matches.frame


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: Overlap = Overlap(),
    min_words: int = MIN_INFORMATIVE_WORDS,
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, longest_overlap`` (in words) for each document.

    Items of any length are counted, and an overlap of at least ``min_words`` flags the document.

    Null or empty text in a document or item matches nothing, and texts are never truncated. Items
    with a null id are still matched. An empty benchmark flags no documents, and an empty corpus
    produces no rows. Documents with a null id and extra columns are ignored, and documents are
    deduplicated by id.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, overlap)
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_words").alias("n_words"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.max("n_words").alias("longest_overlap"))
    )
    doc_stats = (
        deduplicate_by_id(docs, "text")
        .join(compact(overlap_stats).frame, "doc_id", "left")
        .fillna(0)
    )
    contaminated_expr = f"longest_overlap >= {max(min_words, 1)} AS contaminated"
    return doc_stats.selectExpr(
        "doc_id", contaminated_expr, "n_items", "longest_overlap"
    )


def _hash_words(batch: pa.RecordBatch) -> Ragged:
    return Words.folded(batch["text"]).with_characters_apart().hashes()


def _compute_seeds(
    words: Ragged, mask: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position where the mask fits in a text and the hash of the words it selects."""
    starts = words.window_starts(mask[-1] + 1)
    n_windows = max(len(words.values) - mask[-1], 0)
    factors = odd_constants(mask[-1] + 1)
    hashes = sum(
        words.values[offset : offset + n_windows] * factors[offset] for offset in mask
    )
    return starts, mix64(hashes[starts]).view(np.int64)


def _build_seed_columns(
    words: Ragged, seed_arrays: list[tuple[np.ndarray, np.ndarray]]
) -> list:
    positions, seeds = map(np.concatenate, zip(*seed_arrays))
    order = np.argsort(positions, kind="stable")
    columns = [words.places[positions[order]], seeds[order]]
    structs = words.pick(
        positions[order], pa.StructArray.from_arrays(columns, ["place", "seed"])
    )
    return [
        Ragged(words.values.view(np.int64), words.offsets).to_arrow(),
        structs.to_arrow(),
    ]


def _seed_benchmark_items(overlap: Overlap, batch: pa.RecordBatch) -> list:
    words = _hash_words(batch)
    seed_arrays = [(np.empty(0, np.int64),) * 2]
    widths = np.minimum(words.lengths, overlap.window)[words.rows]
    for width in np.unique(widths).tolist():
        for mask in overlap.for_length(width).masks:
            starts, seeds = _compute_seeds(words, mask)
            seed_arrays.append(
                (starts[widths[starts] == width], seeds[widths[starts] == width])
            )
    return [batch["item_id"], *_build_seed_columns(words, seed_arrays)]


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    n_bits = 2 ** min(
        max((n_seeds * _BITS_PER_SEED).bit_length(), _FILTER_BITS[0]), _FILTER_BITS[-1]
    )
    slot_exprs = ", ".join(
        f"shiftright(seed, {shift}) & {n_bits - 1}" for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.selectExpr(f"explode(array({slot_exprs})) AS slot")
        .groupBy(expr("int(slot DIV 64) AS word"))
        .agg(expr("bit_or(1L << int(slot % 64)) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _extract_excerpts(
    overlap: Overlap, masks: list, bloom: Broadcast, batch: pa.RecordBatch
) -> list:
    """Return the excerpts within one window of any Bloom filter hit, with the seeds that hit."""
    words, bitset, seed_arrays = (
        _hash_words(batch),
        bloom.value,
        [(np.empty(0, np.int64),) * 2],
    )
    for mask in masks:
        starts, seeds = _compute_seeds(words, mask)
        for shift in _PROBE_SHIFTS:
            slots = seeds >> shift & 8 * len(bitset) - 1
            hit_indices = np.flatnonzero(
                bitset.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1
            )
            starts, seeds = starts[hit_indices], seeds[hit_indices]
        seed_arrays.append((starts, seeds))
    hits = np.concatenate([starts for starts, _ in seed_arrays])
    rows = words.rows
    in_excerpt = coverage_mask(
        np.maximum(hits - overlap.window, words.offsets[rows[hits]]),
        np.minimum(hits + overlap.window, words.offsets[rows[hits] + 1]),
        len(rows),
    )
    word_indices, (run_starts, run_ends) = np.flatnonzero(in_excerpt), find_true_runs(
        in_excerpt, words.offsets
    )
    excerpts = Ragged.of(words.values[word_indices], run_ends - run_starts)
    seed_arrays = [
        (np.searchsorted(word_indices, starts), seeds) for starts, seeds in seed_arrays
    ]
    doc_ids = batch["doc_id"].take(rows[run_starts])
    return [
        doc_ids,
        run_starts - words.offsets[rows[run_starts]],
        *_build_seed_columns(excerpts, seed_arrays),
    ]


def _verify_overlaps(
    overlap: Overlap, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_substitutions = np.array(
        [overlap.for_length(n + 1).substitutions for n in range(overlap.window)]
    )
    for batch in batches:
        words = Ragged.from_arrow(batch["words"])
        is_mismatch = words.values != Ragged.from_arrow(batch["item_words"]).values
        mismatch_cumsum = np.append(0, np.cumsum(is_mismatch))
        rows = words.rows
        width = np.minimum(batch["item_length"].to_numpy(), overlap.window)[rows]
        starts = np.flatnonzero(words.places + width <= words.lengths[rows])
        ends = starts + width[starts]
        is_window_match = (
            mismatch_cumsum[ends] - mismatch_cumsum[starts]
            <= max_substitutions[ends - starts - 1]
        )
        in_overlap = coverage_mask(
            starts[is_window_match], ends[is_window_match], len(rows)
        )
        overlap_positions = words.pick(
            np.flatnonzero(in_overlap), words.places[in_overlap]
        )
        matched_rows = np.flatnonzero(overlap_positions.lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(matched_rows),
                "item_id": batch["item_id"].take(matched_rows),
                "start": batch["start"].to_numpy()[matched_rows]
                + overlap_positions.values[overlap_positions.offsets[matched_rows]],
                "n_words": overlap_positions.lengths[matched_rows],
                "n_substituted": words.pick(
                    np.flatnonzero(in_overlap & is_mismatch)
                ).lengths[matched_rows],
            }
        )
