"""A quality classifier: kernel ridge regression over document statistics, then calibration."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, posexplode, stddev_pop

from fourmill.llm.corpus import sample_labelled_documents, map_texts, make_text_udf
from fourmill.llm.tokens import (
    Ragged,
    Words,
    code_points,
    find_true_runs,
    shingles,
    decode_strings,
    translate,
)
from fourmill.operators.arrays import to_lists, to_matrix
from fourmill.operators.skew import compact
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import release

register_module_by_value(__name__)

_LOWER, _UPPER, _DIGIT, _SPACE, _PAUSE, _SYMBOL = _KINDS = range(6)

# Common sentence punctuation in Latin and CJK scripts.
_PUNCTUATION_CHARS = ".,;:'’-。、，"

# Standardized statistics are clipped to this many standard deviations from the mean.
_MAX_SCALED_VALUE = 5.0

_ROWS_PER_CHUNK = 2_000
_ROWS_PER_TASK = 10_000
_CALIBRATION_BINS = 500


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products approximate a Gaussian kernel on scaled statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip(
            (statistics - self.mean) / self.deviation,
            -_MAX_SCALED_VALUE,
            _MAX_SCALED_VALUE,
        )
        angles = scaled @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, with an isotonic curve mapping scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed over the full text.

        Null or blank texts score 0. Rows are scored independently and other columns have no effect,
        so identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            statistics = document_statistics(texts)
            raw_scores = self.features(statistics) @ self.weights
            scores = np.interp(raw_scores, self.knots, self.probabilities)
            return pa.array(np.where(statistics[:, 0] > 0, scores.round(9), 0.0))

        return make_text_udf(score_batch, "double")(text)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute each text's word count, word length, character class ratios and repetition ratios."""
    spans = Words.split(texts)
    words = spans.hashes()
    lines = Words(
        spans.units, *find_true_runs(spans.units.values != 0x0A, spans.units.offsets)
    ).hashes()
    char_classes = translate(code_points(decode_strings(texts)), _classify_character)
    flat_indices = char_classes.rows * len(_KINDS) + char_classes.values
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(_KINDS)
    ).reshape(-1, len(_KINDS))
    n_words = np.maximum(words.lengths, 1)
    bigram_starts = words.window_starts(2)
    adjacent_repeats = bigram_starts[
        words.values[bigram_starts] == words.values[bigram_starts + 1]
    ]
    ratios = [
        *(class_counts / np.maximum(char_classes.lengths, 1)[:, None]).T,
        words.pick(np.flatnonzero(spans.ends - spans.starts <= 3)).lengths / n_words,
        words.pick(adjacent_repeats).lengths / n_words,
        *map(_duplicate_ratio, (words, shingles(words, 3), lines)),
    ]
    mean_word_length = (char_classes.lengths - class_counts[:, _SPACE]) / n_words
    return np.column_stack(
        [np.log1p(words.lengths), np.log1p(mean_word_length), *np.sqrt(ratios)]
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _PAUSE if character in _PUNCTUATION_CHARS else _SYMBOL


def _duplicate_ratio(items: Ragged) -> np.ndarray:
    return (items.lengths - items.distinct().lengths) / np.maximum(items.lengths, 1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    n_frequencies: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on at most ``max_labelled`` documents listed in ``labels`` (``doc_id, label``).

    Each partition computes partial sums of the normal equations, and the driver solves only the
    aggregated system. ``bandwidth`` is the kernel width, in standard deviations per statistic.
    Isotonic regression then calibrates on leave-one-out scores, so no holdout set is needed.

    Null labels, labels other than 0 and 1, and labels with no matching document are ignored. If a
    document has several labels, the maximum is used. With no labels, non-blank texts score 0.5.
    """
    examples = compact(
        map_texts(
            sample_labelled_documents(docs, labels, max_labelled),
            lambda batch: [
                batch["label"],
                to_lists(document_statistics(batch["text"])),
            ],
            "label double, statistics array<double>",
        )
    ).frame
    n_statistics = document_statistics(pa.array([""])).shape[1]
    stat_cols = [col("statistics")[i] for i in range(n_statistics)]
    count, prior, means, stddevs = examples.agg(
        F.count("*"),
        avg("label"),
        array(*map(avg, stat_cols)),
        array(*map(stddev_pop, stat_cols)),
    ).first()
    frequency_scale = 1 / (bandwidth * np.sqrt(n_statistics))
    features = FourierFeatures(
        np.array([value or 0.0 for value in means]),
        np.array([max(value or 0.0, 0.01) for value in stddevs]),
        np.random.default_rng(seed).normal(
            0, frequency_scale, (n_statistics, n_frequencies)
        ),
    )
    if count == 0:
        return QualityModel(
            features, np.zeros(2 * n_frequencies), np.zeros(1), np.array([0.5])
        )
    training_df = examples.repartition(-(-count // _ROWS_PER_TASK))
    equations = _normal_equations(training_df, features, prior)
    # Avoid np.linalg.inv: OpenBLAS's threaded LU can deadlock in a process that has forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = (eigenvectors / (eigenvalues + ridge)) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    score_leave_one_out = partial(_leave_one_out, features, weights, inverse, prior)
    bins = (
        training_df.mapInArrow(score_leave_one_out, "score double, label double")
        .groupBy(expr(f"width_bucket(score, -1, 1, {_CALIBRATION_BINS}) AS bin"))
        .agg(F.count("*"), F.sum("label"), F.sum("score"))
        .collect()
    )
    release(examples)
    return QualityModel(
        features, weights, *fit_isotonic_curve(row[1:] for row in sorted(bins))
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(start, _ROWS_PER_CHUNK)
            yield to_matrix(chunk["statistics"]), chunk["label"].to_numpy()


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Return the feature Gram matrix ``X.T @ X``, augmented with ``X.T @ (labels - prior)``."""
    n_features = 2 * features.frequencies.shape[1]
    schema = "equation bigint, sums array<double>"

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for statistics, labels in _rows(batches):
            feature_matrix = features(statistics)
            sums += feature_matrix.T @ np.column_stack([feature_matrix, labels - prior])
        yield pa.record_batch(
            {"equation": np.arange(n_features), "sums": to_lists(sums)}
        )

    entries = (
        examples.mapInArrow(aggregate_partition, schema)
        .select("equation", posexplode("sums").alias("term", "value"))
        .groupBy("equation", "term")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    equations = np.zeros((n_features, n_features + 1))
    equations[entries["equation"].to_numpy(), entries["term"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return equations


def _leave_one_out(
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
    prior: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each example's leave-one-out score from its leverage, without refitting."""
    for statistics, labels in _rows(batches):
        feature_matrix = features(statistics)
        leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
        scores = (feature_matrix @ weights - leverage * (labels - prior)) / (
            1 - leverage
        )
        yield pa.record_batch({"score": scores, "label": labels})


def fit_isotonic_curve(
    bins: Iterable[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing calibration curve with the pool adjacent violators algorithm.

    ``bins`` holds (count, sum of labels, sum of scores) in ascending score order. Returns the mean
    score and the mean label of each pool.
    """
    pools: list[np.ndarray] = []
    for totals in bins:
        pool = np.array(totals, float)
        while pools and pools[-1][1] * pool[0] > pool[1] * pools[-1][0]:
            pool += pools.pop()
        pools.append(pool)
    counts, label_sums, score_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts
