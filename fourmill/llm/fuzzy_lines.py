"""Corpus-wide removal of near-duplicate lines using MinHash."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    octet_length,
)

from fourmill.llm.corpus import map_texts, deduplicate_by_id, slices
from fourmill.llm.linking import Similarity, cluster_similar_texts
from fourmill.llm.repeats import (
    Occurrences,
    expand_run_positions,
    find_similar_positions,
)
from fourmill.llm.tokens import (
    Ragged,
    flag_run_starts,
    code_points,
    odd_constants,
    shingles,
    decode_strings,
)
from fourmill.operators.skew import compact, join_lookup
from fourmill.settings import configured
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import materialize, release

register_module_by_value(__name__)

# Band collisions between unrelated lines become more common as the corpus grows. To filter them
# out, each band key is stored with a sketch of one bit from each of 64 MinHash values.
_SKETCH_BITS = 64

# Each parity bitmap has 2^4 64-bit words, enough to distinguish lines of 2,000 characters.
_PARITY_WORD_BITS = 4

# Estimate used only to size the hash buckets. Avoids decoding every text to count its lines.
_BYTES_PER_LINE = 200

# Clustering caches many narrow tables only to measure their size, so they need neither a fixed
# partition count nor compression.
_TEMP_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
    "spark.sql.inMemoryColumnarStorage.compressed": False,
}


@dataclass(frozen=True)
class LineSimilarity(Similarity):
    """Jaccard similarity over ``width``-character shingles of trimmed, lowercased lines.

    The default banding has 99.93% recall at the threshold and 99.999% at a similarity of 0.85.
    A sketch filters out accidental band collisions before the lines are fetched, and rejects a
    pair at the threshold with probability ``sketch_risk``. Set it to 0 to verify every pair that
    shares a band.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 24
    rows: int = 6
    sketch_risk: float = 1e-4

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        return shingles(self._characters(texts), self.width).distinct()

    def summarise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Compute shingle counts and MinHash signatures, using 32-bit hashes for SIMD throughput.

        A maximum is the minimum under the reversed order, so each permutation yields two values.
        They are stored half a signature apart to keep the values within a band independent.
        """
        characters = self._characters(texts)
        width = self.width
        n_hashes = self.bands * self.rows
        n_permutations = (self.bands + 1) // 2 * self.rows
        non_empty = np.flatnonzero(characters.lengths)
        starts = characters.offsets[non_empty]
        ends = characters.offsets[non_empty + 1]
        factors = odd_constants(width + n_permutations).astype(np.uint32)
        hashes = characters.values * factors[0]
        for offset in range(1, width):
            hashes[:-offset] += characters.values[offset:]
            hashes *= factors[offset]
            hashes ^= hashes >> 15
        # Windows that cross a line boundary reuse the hash of the line's last complete window.
        hashes[ends[:, None] - np.arange(1, width)] = hashes[ends - width, None]
        hashes |= 1
        signatures = np.zeros((2 * n_permutations, len(texts)), np.uint32)
        for minima, maxima, factor in zip(
            signatures, signatures[n_permutations:], factors[width:]
        ):
            # The hashes are already random, so an odd multiplier is a sufficient permutation.
            hashes *= factor
            minima[non_empty] = np.minimum.reduceat(hashes, starts)
            maxima[non_empty] = np.maximum.reduceat(hashes, starts)
        return np.maximum(characters.lengths - width + 1, 0), signatures[:n_hashes].T

    def screen(self, sets: Ragged) -> Callable[[np.ndarray], np.ndarray]:
        """Return a filter that drops pairs whose parity bitmaps differ too much to match.

        Each differing bit implies a shingle found in only one of the two lines, so there are no
        false negatives. This avoids exact comparison of the many unrelated lines that share a band
        of common shingles.
        """
        bitmaps = _compute_parity_bitmaps(sets)
        sizes = sets.lengths

        def filter_pairs(pairs: np.ndarray) -> np.ndarray:
            left, right = pairs.T
            min_diff = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            # Very long lines saturate the bitmap, making the size difference a tighter bound.
            min_diff = np.maximum(min_diff, np.abs(sizes[left] - sizes[right]))
            total_size = sizes[left] + sizes[right]
            return pairs[self.reaches(total_size - min_diff, total_size + min_diff)]

        return filter_pairs

    def _characters(self, texts: pa.Array) -> Ragged:
        lines = (text.strip().lower() for text in decode_strings(texts))
        return code_points([line and line.ljust(self.width) for line in lines])


def remove_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate similar lines, keeping the first in each group by ``doc_id`` and line number.

    Texts are split on line feeds. Lines that share a MinHash band are linked if the exact Jaccard
    similarity of their shingles meets the threshold. Groups are the connected components of those
    links, within or across documents. Only lines with a shared band are materialized as rows.

    Returns ``doc_id, text, n_lines, n_removed``. Blank lines are always kept, and a line shorter
    than the shingle width counts as one shingle. A null text stays null and has no lines; an empty
    text has one. Texts are never truncated, and empty input returns no rows. Rows with a null id
    and extra columns are ignored, and rows are deduplicated by id.
    """
    docs = deduplicate_by_id(docs, "text")
    n_lines = (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_LINE
    reader = partial(_band_occurrences, similarity)
    collisions = find_similar_positions(
        docs, reader, n_lines * similarity.bands, _max_hamming_distance(similarity)
    )
    collisions = compact(collisions).frame
    candidates = map_texts(
        join_lookup(docs, compact(_assign_line_ids(collisions)), "doc_id"),
        _extract_candidate_lines,
        "id bigint, doc_id bigint, line_no bigint, text string",
    )
    candidates = materialize(candidates)
    with configured(docs.sparkSession, _TEMP_CACHE_SETTINGS):
        duplicates = cluster_similar_texts(candidates, similarity).where(
            "id != component"
        )
    removed = compact(
        duplicates.groupBy("doc_id").agg(collect_list("line_no").alias("removed"))
    )
    release(collisions, candidates)
    return map_texts(
        join_lookup(docs, removed, "doc_id", "left"),
        _drop_removed_lines,
        "doc_id bigint, text string, n_lines bigint, n_removed bigint",
    )


def _assign_line_ids(collisions: DataFrame) -> DataFrame:
    """Reserve an id per candidate line in corpus order, from each document's ``first_id``."""
    return (
        collisions.withColumnRenamed("id", "doc_id")
        .orderBy("doc_id")
        .selectExpr(
            "doc_id", "starts", "lengths", "explode(sequence(1, n_places)) AS nth"
        )
        .withColumn("first_id", monotonically_increasing_id())
        .where("nth = 1")
        .drop("nth")
    )


def _split_lines(batch: pa.RecordBatch) -> Ragged:
    line_lists = pc.split_pattern(batch["text"], "\n")
    return Ragged.of(
        line_lists.flatten(), line_lists.value_lengths().fill_null(0).to_numpy()
    )


def _max_hamming_distance(similarity: LineSimilarity) -> int:
    """Return the Hamming distance allowed between the sketches of two lines at the threshold."""
    bits = min(_SKETCH_BITS, similarity.bands * similarity.rows)
    if not similarity.sketch_risk:
        return bits
    p_flip = (1 - similarity.threshold) / 2
    pmf = [
        math.comb(bits, n) * p_flip**n * (1 - p_flip) ** (bits - n)
        for n in range(bits + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - similarity.sketch_risk))


def _compute_sketches(signatures: np.ndarray) -> np.ndarray:
    # MinHash values are odd and have leading zeros, so only the bits in between are random.
    bits = np.zeros((len(signatures), _SKETCH_BITS), bool)
    bits[:, : signatures.shape[1]] = signatures[:, :_SKETCH_BITS] & 16
    return np.packbits(bits).view(np.uint64)


def _compute_parity_bitmaps(sets: Ragged) -> np.ndarray:
    """Build a bitmap per set in which each shingle toggles one bit. The hashes must be sorted."""
    bitmaps = np.zeros((len(sets.lengths), 1 << _PARITY_WORD_BITS), np.uint64)
    words = sets.rows << _PARITY_WORD_BITS
    words |= (sets.values >> (64 - _PARITY_WORD_BITS)).view(np.int64)
    starts = np.flatnonzero(flag_run_starts(words))
    bitmaps.flat[words[starts]] = np.bitwise_xor.reduceat(
        np.uint64(1) << (sets.values & 63), starts
    )
    return bitmaps


def _band_occurrences(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[Occurrences]:
    for batch in batches:
        lines = _split_lines(batch)
        doc_ids = batch["doc_id"].to_numpy()[lines.rows]
        line_numbers = lines.places
        for chunk in slices(lines.values):
            sizes, signatures = similarity.summarise(lines.values[chunk])
            non_empty = np.flatnonzero(sizes)
            keys = similarity.band_keys(signatures[non_empty]).ravel()
            sketches = np.repeat(
                _compute_sketches(signatures)[non_empty], similarity.bands
            )
            idx = np.repeat(chunk.start + non_empty, similarity.bands)
            yield Occurrences(
                doc_ids[idx], line_numbers[idx], np.column_stack([keys, sketches])
            )


def _extract_candidate_lines(batch: pa.RecordBatch) -> list:
    lines = _split_lines(batch)
    idx = expand_run_positions(batch, lines.offsets)
    by_doc = lines.pick(idx, idx)
    line_ids = batch["first_id"].to_numpy()[by_doc.rows] + by_doc.places
    return [
        line_ids,
        batch["doc_id"].take(by_doc.rows),
        lines.places[idx],
        lines.values.take(idx),
    ]


def _drop_removed_lines(batch: pa.RecordBatch) -> list:
    lines = _split_lines(batch)
    removed = Ragged.from_arrow(batch["removed"])
    keep_mask = np.ones(len(lines.values), bool)
    keep_mask[lines.offsets[removed.rows] + removed.values] = False
    retained_lines = lines.pick(
        np.flatnonzero(keep_mask), lines.values.filter(keep_mask)
    ).to_arrow()
    texts = pc.if_else(
        batch["text"].is_valid(), pc.binary_join(retained_lines, "\n"), None
    )
    return [batch["doc_id"], texts, lines.lengths, removed.lengths]
