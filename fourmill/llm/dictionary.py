"""Vectorized features that measure how closely strings resemble natural language."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, lower, regexp_extract_all

from fourmill.llm.corpus import limit_batch_bytes
from fourmill.llm.tokens import (
    Ragged,
    code_points,
    coverage_mask,
    raw_bytes,
    find_true_runs,
    translate,
    window_hashes,
)
from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

# Tokens of at least this length could be keys, so they never count as words, however frequent.
KEY_LENGTH = 16

_MIN_WORD_LENGTH = 3
_WORD = (
    rf"(?<![\pL\pM\pN])[\pL\pM]{{{_MIN_WORD_LENGTH},{KEY_LENGTH - 1}}}(?![\pL\pM\pN])"
)

_LOWER, _UPPER, _DIGIT, _OTHER = range(4)
_CODE_POINT_BITS = 21


class Dictionary:
    """Sorted word hashes and character bigram surprisals for words of any script and length."""

    def __init__(self, words: Iterable[str]):
        letters = _fold_case(
            code_points(list({word.lower() for word in words if word}))
        )
        lengths = letters.lengths
        starts = letters.offsets[:-1]
        self._by_length = {
            length: np.unique(
                window_hashes(letters.values, starts[lengths == length], length)
            )
            for length in np.unique(lengths).tolist()
        }
        bigrams = window_hashes(letters.values, letters.window_starts(2), 2)
        self._pairs, counts = np.unique(bigrams, return_counts=True)
        self._surprise = np.log2(len(bigrams) + 2) - np.log2(np.append(counts, 0) + 1)

    @classmethod
    def of_corpus(
        cls, docs: DataFrame, min_count: int = 2, min_share: float = 1e-6
    ) -> "Dictionary":
        """Build a dictionary from a corpus using ``find_common_words``."""
        return cls(find_common_words(docs, min_count, min_share))

    def shapes(self, values: list[str]) -> np.ndarray:
        """Return a feature matrix with one row per value.

        The features are length, entropy, character class ratios, class transition rate, bigram
        surprisal and coverage. Coverage is the fraction of characters that are part of a
        dictionary word, ignoring case.
        """
        characters = code_points(values)
        letters = _fold_case(characters)
        classes = translate(characters, _classify_character).values
        rows = characters.rows
        bigram_starts = characters.window_starts(2)
        lengths = np.maximum(characters.lengths, 1)

        def mean_per_char(row_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, weights, len(values)) / lengths

        keys, counts = np.unique(
            rows << _CODE_POINT_BITS | characters.values, return_counts=True
        )
        key_rows = keys >> _CODE_POINT_BITS
        bigram_ids = _find_sorted_indices(
            self._pairs, window_hashes(letters.values, bigram_starts, 2)
        )
        features = [
            characters.lengths,
            mean_per_char(key_rows, counts * np.log2(lengths[key_rows] / counts)),
            *(
                mean_per_char(rows, classes == kind)
                for kind in (_LOWER, _UPPER, _DIGIT)
            ),
            mean_per_char(
                rows[bigram_starts],
                classes[bigram_starts] != classes[bigram_starts + 1],
            ),
            mean_per_char(rows[bigram_starts], self._surprise[bigram_ids]),
            mean_per_char(rows, self._inside_words(letters)),
        ]
        return np.column_stack(features)

    def _inside_words(self, letters: Ragged) -> np.ndarray:
        covered = np.zeros(len(letters.values), bool)
        max_length = letters.lengths.max(initial=0)
        for length, hashes in self._by_length.items():
            if length <= max_length:
                starts = letters.window_starts(length)
                starts = starts[
                    _find_sorted_indices(
                        hashes, window_hashes(letters.values, starts, length)
                    )
                    >= 0
                ]
                covered |= coverage_mask(starts, starts + length, len(covered))
        return covered


def find_common_words(
    docs: DataFrame, min_count: int = 2, min_share: float = 1e-6
) -> list[str]:
    """Return the words in ``docs.text`` that meet both ``min_count`` and ``min_share``.

    A word is a lowercased run of three or more letters in any script that is not adjacent to a
    digit and is shorter than ``KEY_LENGTH``. Texts are never truncated, and null texts contribute
    no words. ``min_share`` is a fraction of all word occurrences, so the result has at most
    ``1 / min_share`` entries.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    limit_batch_bytes(docs.sparkSession)
    words = regexp_extract_all(lower(col("token").cast("string")), lit(_WORD), 0)
    word_counts = (
        docs.select("text")
        .mapInArrow(
            lambda batches: map(_count_tokens, batches), "token binary, n bigint"
        )
        .select(explode(words).alias("word"), "n")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    try:
        total = word_counts.persist().agg(F.sum("n")).first()[0] or 0
        common_words = word_counts.where(col("n") >= max(min_count, min_share * total))
        return common_words.select("word").toArrow()["word"].to_pylist()
    finally:
        word_counts.unpersist()


def _count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count tokens delimited by non-alphanumeric ASCII characters.

    Pre-aggregating means each distinct token is split into words only once per batch.
    """
    data, offsets = raw_bytes(pc.ascii_lower(batch["text"]))
    in_token = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 0x7F)
    )
    starts, ends = find_true_runs(in_token, offsets)
    boundaries = np.append(np.column_stack([starts, ends]), len(data))
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    tokens_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    )
    tokens = tokens_and_gaps.take(2 * np.flatnonzero(ends - starts >= _MIN_WORD_LENGTH))
    values, counts = pc.value_counts(tokens).flatten()
    return pa.record_batch({"token": values.cast(pa.binary()), "n": counts})


def _fold_case(characters: Ragged) -> Ragged:
    return translate(characters, lambda character: ord(character.lower()[0]))


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return _DIGIT if character.isdigit() else _OTHER


def _find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets) % len(sorted_values)
    return np.where(sorted_values[indices] == targets, indices, -1)
