"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: a slot holds one bit for each language, so three lookups and two ANDs
give the mask of all languages that contain an n-gram.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, shiftright

from fourmill.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    sample_by_id,
    make_text_udf,
)
from fourmill.llm.tokens import (
    Ragged,
    code_points,
    decode_strings,
    translate,
    window_hashes,
)
from fourmill.operators.skew import compact, join_lookup
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import release
from fourmill.sources.tables import create_local_df

register_module_by_value(__name__)

UNDETERMINED = "und"

_PROBES, _PROBE_SHIFT = 3, 20

# Each filter has 2^8 to 2^24 slots. Memory permitting, it gets 64 slots per n-gram of the language
# with the most n-grams, and at least one million.
_SLOT_BITS = range(8, 25)
_SLOTS_PER_GRAM, _ROOMY = 64, 1_000_000

# Exclude an n-gram from a language if it is more than this many times as frequent in another.
# Otherwise, quotations in the training texts would put every n-gram into every filter.
_DOMINANCE = 4

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i % 8`` of ``slices[i // 8, slot]`` stores that slot of the filter for ``languages[i]``.
    """

    languages: Sequence[str]
    orders: Sequence[int]
    slices: np.ndarray

    @property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false-positive rate of each language's filter."""
        set_bits = [
            np.bincount(masks, minlength=256) @ _BITS_OF_BYTE for masks in self.slices
        ]
        return (
            np.ravel(set_bits)[: len(self.languages)] / self.slices.shape[1]
        ) ** _PROBES

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for each text, using all its n-grams.

        Predicts the language with the most filter hits after correcting for false positives. The
        score is its fraction of the hits across all languages, and ties go to the language with
        more training documents. Null texts and texts without letters return ``und`` with score 0,
        as do all texts if no language was fitted. Each row is classified independently of other
        rows and columns.
        """
        slices_bc = SparkSession.active().sparkContext.broadcast(self.slices)
        labels = np.array([*self.languages, UNDETERMINED], object)
        orders = self.orders
        fpr = self.false_positive_rates

        def predict_batch(texts: pa.Array) -> pa.Array:
            hits, ngram_counts = _count_filter_hits(
                slices_bc.value, _normalize_letters(texts), orders
            )
            hits = np.maximum(hits[:, : len(fpr)] - np.outer(ngram_counts, fpr), 0) / (
                1 - fpr
            )
            hits = np.column_stack([hits, np.zeros(len(ngram_counts))])
            predictions = np.where(ngram_counts > 0, hits.argmax(axis=1), -1)
            score = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1)
            columns = [pa.array(labels[predictions], pa.string()), score]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return make_text_udf(predict_batch, "struct<lang_pred: string, score: double>")(
            text
        )


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (2, 4),
    max_docs_per_language: int = 4_000,
    max_filter_bytes: int = 64 << 20,
) -> LanguageFilters:
    """Fit filters on ``doc_id, text, lang``, using up to ``max_docs_per_language`` full texts each.

    ``orders`` lists the character n-gram lengths. Text is lowercased, and each run of non-letters
    is collapsed to one space. Rows with a null in any of the three columns contribute no n-grams,
    rows are deduplicated by id, and empty input returns a model with no languages.

    The filters are sized from the observed n-gram counts and use at most ``max_filter_bytes`` in
    total. Undersized filters have higher false-positive rates, but no false negatives.
    """
    docs = deduplicate_by_id(docs, "text", "lang").where("lang IS NOT NULL")
    doc_counts = docs.groupBy("lang").count().orderBy(desc("count"), "lang")
    max_languages = 8 * max_filter_bytes >> _SLOT_BITS[0]
    languages = [row.lang for row in doc_counts.take(max_languages + 1)]
    if len(languages) > max_languages:
        raise ValueError(
            f"max_filter_bytes leaves room for only {max_languages} languages"
        )
    sampled_ids = sample_by_id(docs.drop("text"), max_docs_per_language, col("lang"))
    lang_ids = create_local_df(
        docs.sparkSession, enumerate(languages), "number bigint, lang string"
    )
    sampled_ids = compact(join_lookup(sampled_ids, lang_ids, "lang").drop("lang"))
    sample = join_lookup(docs, sampled_ids, "doc_id").select("number", "text")
    counts = map_texts(
        sample, partial(_count_ngrams, orders), "number long, gram long, n long"
    )
    counts = compact(counts.groupBy("number", "gram").agg(F.sum("n").alias("n"))).frame
    totals = compact(
        counts.groupBy("number").agg(expr("sum(n) total"), expr("count(*) grams"))
    )
    target_slots = max(
        _SLOTS_PER_GRAM * (totals.frame.agg(F.max("grams")).first()[0] or 0), _ROOMY
    )
    max_slot_bits = (8 * max_filter_bytes // max(len(languages), 8)).bit_length() - 1
    n_slots = 2 ** max(
        min(target_slots.bit_length(), max_slot_bits, _SLOT_BITS[-1]), _SLOT_BITS[0]
    )
    probe_hashes = (
        shiftright("gram", probe * _PROBE_SHIFT) for probe in range(_PROBES)
    )
    slots = array(*(bits.bitwiseAND(n_slots - 1) for bits in probe_hashes))
    words = (
        join_lookup(counts, totals, "number")
        .withColumn("share", col("n") / col("total"))
        .withColumn("greatest", F.max("share").over(Window.partitionBy("gram")))
        .where(col("share") * _DOMINANCE >= col("greatest"))
        .select("number", explode(slots).alias("slot"))
        .groupBy(expr("int(number) AS number"), expr("int(slot DIV 64) AS word"))
        .agg(expr("bit_or(1L << int(slot % 64)) AS bits"))
        .toArrow()
    )
    release(sampled_ids.frame, counts, totals.frame)
    filters = np.zeros((len(languages), n_slots // 64), np.int64)
    filters[words["number"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    slices = np.zeros((-(-len(languages) // 8), n_slots), np.uint8)
    for i, bits in enumerate(filters):
        slices[i // 8] |= np.unpackbits(bits.view(np.uint8), bitorder="little") << i % 8
    return LanguageFilters(languages, tuple(orders), slices)


def _normalize_letters(texts: pa.Array) -> Ragged:
    """Return each text's lowercased letters, with a single 0 before, between and after words."""
    padded = code_points([f" {text} " for text in decode_strings(texts)])
    letters = translate(padded, lambda c: c.isalpha() * ord(c.lower()[0]))
    keep_mask = letters.values > 0
    keep_mask[1:] |= letters.values[:-1] > 0
    keep_mask[letters.offsets[:-1]] = True
    return letters.pick(np.flatnonzero(keep_mask))


def _hash_ngrams(letters: Ragged, order: int) -> Ragged:
    starts = letters.window_starts(max(order, 2))
    return letters.pick(
        starts, window_hashes(letters.values, starts, order, seed=order)
    )


def _count_ngrams(orders: Sequence[int], batch: pa.RecordBatch) -> list:
    letters = _normalize_letters(batch["text"])
    lang_ids = batch["number"].to_numpy()
    table = pa.concat_tables(
        pa.table(
            {"number": lang_ids[ngrams.rows], "gram": ngrams.values.view(np.int64)}
        )
        for ngrams in (_hash_ngrams(letters, order) for order in orders)
    )
    counts = table.group_by(["number", "gram"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return [column.to_numpy() for column in counts.columns]


def _count_filter_hits(
    slices: np.ndarray, letters: Ragged, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit count per filter and its total n-gram count."""
    n_texts = len(letters.lengths)
    hits = np.zeros((n_texts, len(slices), 8))
    ngram_counts = np.zeros(n_texts)
    for order in orders:
        ngrams = _hash_ngrams(letters, order)
        hashes, bin_offsets = ngrams.values.view(np.int64), ngrams.rows * 256
        slots = [
            hashes >> probe * _PROBE_SHIFT & slices.shape[1] - 1
            for probe in range(_PROBES)
        ]
        for i, masks in enumerate(slices):
            hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
            mask_counts = np.bincount(bin_offsets + hit_masks, minlength=n_texts * 256)
            hits[:, i] += mask_counts.reshape(n_texts, 256) @ _BITS_OF_BYTE
        ngram_counts += ngrams.lengths
    return hits.reshape(n_texts, 8 * len(slices)), ngram_counts
