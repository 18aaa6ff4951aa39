"""Substring deduplication across documents, doubling the window length at each level."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from fourmill.llm.corpus import map_texts, deduplicate_by_id, slice_batches
from fourmill.llm.repeats import (
    Occurrences,
    places_seen_earlier,
    expand_run_positions,
    repeated_places,
)
from fourmill.llm.tokens import (
    Ragged,
    Words,
    coverage_mask,
    find_true_runs,
    window_hashes,
)
from fourmill.operators.skew import compact, join_lookup
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import release

register_module_by_value(__name__)

# Estimate used only to size the first level's hash buckets, before word counts are available.
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, initial_window: int = 13
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. All windows of
    ``initial_window`` words are hashed first. A window twice as long can only repeat if both its
    halves do, so each subsequent level hashes only those candidates, until ``window`` is reached or
    none remain. The final level compares more than 96 hash bits.

    Returns ``doc_id, text, n_words, n_removed, removed``, where ``removed`` lists the removed spans
    as ``start`` (a zero-based word offset) and ``length``. Whitespace around a span is preserved.
    Windows are matched against the original input, and repetition within a single document does not
    trigger removal. Null texts become empty, texts are never truncated, and empty input returns no
    rows. Rows with a null id and extra columns are ignored, and rows are deduplicated by id.
    """
    if window < 1 or initial_window < 1:
        raise ValueError("window lengths must be positive")
    docs = deduplicate_by_id(docs, "text").withColumnRenamed("doc_id", "id")
    n_candidates = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    matches = None
    half = 0
    length = min(initial_window, window)
    while True:
        search, n_hashes = (
            (places_seen_earlier, 2) if length == window else (repeated_places, 1)
        )
        candidate_docs = docs if matches is None else join_lookup(docs, matches, "id")
        level_matches = compact(
            search(
                candidate_docs,
                partial(_hash_candidate_windows, half, length, n_hashes),
                n_candidates,
            )
        )
        if matches is not None:
            release(matches.frame)
        matches = level_matches
        n_candidates = level_matches.frame.agg(F.sum("n_places")).first()[0]
        if length == window or not n_candidates:
            break
        half, length = length, min(2 * length, window)
    return map_texts(
        join_lookup(docs, matches, "id", "left"),
        partial(_remove_passages, window),
        "doc_id bigint, text binary, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, length: bigint>>",
    ).withColumn("text", col("text").cast("string"))


def _hash_candidate_windows(
    half: int, length: int, n_hashes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Occurrences]:
    """Hash the ``length``-word windows whose first and last ``half`` words are known repeats."""
    for batch in slice_batches(batches):
        words = Words.split(batch["text"]).hashes()
        starts = words.window_starts(length)
        if half:
            is_repeat = np.zeros(len(words.values), bool)
            is_repeat[expand_run_positions(batch, words.offsets)] = True
            starts = starts[is_repeat[starts] & is_repeat[starts + length - half]]
        rows = words.pick(starts).rows
        hashes = [
            window_hashes(words.values, starts, length, seed)
            for seed in range(n_hashes)
        ]
        ids = batch["id"].to_numpy()[rows]
        yield Occurrences(ids, starts - words.offsets[rows], np.column_stack(hashes))


def _remove_passages(window: int, batch: pa.RecordBatch) -> list:
    spans = Words.split(batch["text"])
    words = spans.hashes()
    starts = _add_intra_document_repeats(
        words, expand_run_positions(batch, words.offsets), window
    )
    is_removed = coverage_mask(starts, starts + window, len(words.values))
    run_starts, run_ends = find_true_runs(is_removed, words.offsets)
    runs_by_doc = words.pick(run_starts)
    removed = pa.StructArray.from_arrays(
        [run_starts - words.offsets[runs_by_doc.rows], run_ends - run_starts],
        ["start", "length"],
    )
    data, doc_offsets = spans.units
    removed_byte_ranges = np.column_stack(
        [spans.starts[run_starts], spans.ends[run_ends - 1]]
    )
    texts = []
    for doc_start, doc_ranges, doc_end in zip(
        doc_offsets,
        np.split(removed_byte_ranges, runs_by_doc.offsets[1:]),
        doc_offsets[1:],
    ):
        retained_bounds = [doc_start, *doc_ranges.ravel(), doc_end]
        texts.append(
            b"".join(
                data[start:end]
                for start, end in zip(retained_bounds[::2], retained_bounds[1::2])
            )
        )
    n_removed = words.pick(np.flatnonzero(is_removed)).lengths
    return [
        batch["id"],
        texts,
        words.lengths,
        n_removed,
        Ragged(removed, runs_by_doc.offsets).to_arrow(),
    ]


def _add_intra_document_repeats(
    words: Ragged, matched_starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the start positions of matched windows and of their repeats in the same document."""
    rows = words.rows.view(np.uint64)
    starts = words.window_starts(window)
    starts = starts[np.isin(rows[starts], rows[matched_starts])]
    hashes = window_hashes(words.values, starts, window) + rows[starts]
    return starts[np.isin(hashes, hashes[np.searchsorted(starts, matched_starts)])]
