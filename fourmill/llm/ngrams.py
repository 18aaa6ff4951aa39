"""Compute exact counts of frequent word n-grams without materializing the rare ones.

The first pass feeds all n-gram hashes to Misra-Gries summaries. It has no false negatives, since
hash collisions only increase counts. The second pass counts the candidates by their actual words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from fourmill.llm.corpus import limit_batch_bytes
from fourmill.llm.misra_gries import (
    SPARE_CAPACITY,
    find_frequent_keys,
    keys_by_block,
    unpack,
)
from fourmill.llm.tokens import Words, mix64, raw_bytes, find_true_runs
from fourmill.operators.arrays import group_consecutive_rows
from fourmill.operators.skew import Measured, compact
from fourmill.settings import BROADCAST_BYTES, PositiveIntSetting, estimate_partitions
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import materialize, release

register_module_by_value(__name__)

# Approximate maximum counters per summary, used to choose the number of hash partitions.
COUNTERS_PER_SUMMARY = PositiveIntSetting(
    "spark.fourmill.countersPerSummary", 2_000_000
)

# If there are too many candidates to broadcast, each text block of this size gets its own list.
TEXT_BYTES_PER_BLOCK = PositiveIntSetting("spark.fourmill.textBytesPerBlock", 4 << 20)

# Word delimiters. BREAKS also end a segment, and n-grams never cross segment boundaries.
SPACES = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"

# These two constants only affect task sizing.
_BYTES_PER_WORD = 7
_MIN_NGRAMS_PER_TASK = 1_000_000

# Every counting task emits most of the frequent phrases, so use a few large tasks. Each task
# pre-aggregates its counts and flushes them once it exceeds the phrase limit.
_TEXT_BYTES_PER_COUNTING_TASK = 512 << 20
_MAX_BUFFERED_PHRASES = 500_000

_COUNTS_SCHEMA = "group string, phrase binary, count bigint"


def count_frequent_ngrams(texts: DataFrame, min_count: int, max_words: int) -> Measured:
    """Return ``group, phrase, count`` for n-grams seen at least ``min_count`` times in a group.

    ``texts`` must have non-null ``group`` and ``text`` columns. A-Z is lowercased, overlapping
    occurrences are counted, and words in a phrase are joined by single spaces. The count for the
    empty phrase is the group's total word count.
    """
    if not 1 <= min_count < 2**32 or max_words < 1:
        raise ValueError(
            "min_count and max_words must be positive, and min_count below 2 ** 32"
        )
    spark = texts.sparkSession
    limit_batch_bytes(spark)
    texts = texts.select("group", "text", xxhash64("group").alias("seed"))
    num_rows, text_bytes = texts.agg(
        F.count("*"), expr("coalesce(sum(octet_length(text)), 0)")
    ).first()
    estimated_ngrams = max_words * text_bytes // _BYTES_PER_WORD
    min_partitions = (
        SPARE_CAPACITY
        * estimated_ngrams
        // (min_count * COUNTERS_PER_SUMMARY.of(spark))
    )
    partitions = max(
        min_partitions,
        estimate_partitions(spark, estimated_ngrams, _MIN_NGRAMS_PER_TASK),
    )
    ngrams = _Ngrams(max_words, (partitions - 1).bit_length())
    candidates = compact(
        find_frequent_keys(texts, ngrams.keys, ngrams.partitions, min_count)
    )
    materialized = [candidates.frame]
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        text_bytes // _TEXT_BYTES_PER_COUNTING_TASK,
    )
    # Keys double in size when unpacked.
    if 2 * candidates.size_bytes <= BROADCAST_BYTES.of(spark):
        keys = pd.Index(unpack(candidates.frame.toArrow().to_batches()))
        broadcast_keys = spark.sparkContext.broadcast(keys)
        input_df, count_fn = texts.coalesce(num_tasks), partial(
            _count_all, ngrams, broadcast_keys
        )
    else:
        rows_per_block = 1 + num_rows * TEXT_BYTES_PER_BLOCK.of(spark) // text_bytes
        block_id = expr(f"monotonically_increasing_id() DIV {rows_per_block}")
        blocks = materialize(texts.withColumn("block", block_id))
        keys = materialize(
            keys_by_block(blocks, ngrams.keys, ngrams.partitions, candidates.frame)
        )
        materialized += [blocks, keys]
        count_fn = partial(_count_blocks, ngrams)
        input_df = (
            keys.unionByName(blocks, allowMissingColumns=True)
            .repartition(num_tasks, "block")
            .withColumn("is_text", expr("int(text IS NOT NULL)"))
            .sortWithinPartitions("block", "is_text")
        )
    counts = input_df.mapInArrow(
        lambda batches: _merge_counts(count_fn(batches)), _COUNTS_SCHEMA
    )
    totals = counts.groupBy("group", expr("string(phrase) AS phrase")).sum("count")
    totals = totals.toDF("group", "phrase", "count").where(col("count") >= min_count)
    frequent = compact(totals)
    release(*materialized)
    return frequent


class _Pieces(NamedTuple):
    """Tokenized texts, stored as a vocabulary index and source row index for each word.

    ``opens`` flags the first word of each segment and the position after the last word.
    """

    vocabulary: pa.Array
    hashes: np.ndarray
    words: np.ndarray
    rows: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Pieces":
        data = raw_bytes(pc.ascii_lower(texts))
        byte_classes = np.zeros(256, np.uint8)
        byte_classes[list(SPACES)], byte_classes[list(BREAKS)] = 1, 2
        byte_classes = np.frombuffer(
            data.values.tobytes().translate(byte_classes.tobytes()), np.uint8
        )
        starts, ends = find_true_runs(byte_classes == 0, data.offsets)
        is_boundary = np.zeros(len(starts) + 1, bool)
        is_boundary[
            np.searchsorted(
                starts, np.append(np.flatnonzero(byte_classes == 2), data.offsets)
            )
        ] = True
        word_bytes = data.values.tobytes().translate(None, SPACES + BREAKS)
        buffers = [
            None,
            *map(pa.py_buffer, (np.append(0, np.cumsum(ends - starts)), word_bytes)),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        hashes = Words.split(words.dictionary).hashes().values
        rows = data.pick(starts).rows
        return cls(
            words.dictionary, hashes, words.indices.to_numpy(), rows, is_boundary
        )


@dataclass(frozen=True)
class _Ngrams:
    """Hash and count n-grams of up to ``max_words``. A key's top ``bits`` are its partition ID."""

    max_words: int
    bits: int

    @property
    def partitions(self) -> int:
        return 1 << self.bits

    def keys(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the hash key of every n-gram occurrence in the batch."""
        tokens = _Pieces.of(batch["text"])
        starts = np.arange(len(tokens.words))
        word_hashes = tokens.hashes[tokens.words]
        hashes = batch["seed"].to_numpy().view(np.uint64)[tokens.rows]
        key_arrays = []
        for length in range(1, self.max_words + 1):
            hashes = mix64(hashes + word_hashes[starts + length - 1])
            key_arrays.append(hashes >> 32 - self.bits)
            extendable = np.flatnonzero(~tokens.opens[starts + length])
            starts = starts[extendable]
            hashes = hashes[extendable]
        return np.concatenate(key_arrays)

    def count(self, batch: pa.RecordBatch, keys: pd.Index) -> Iterator[pa.RecordBatch]:
        """Count n-grams that match ``keys`` and whose (n-1)-gram prefix and suffix also match.

        N-grams are identified by their prefix ID and last word, not by hash.
        """
        tokens = _Pieces.of(batch["text"])
        groups = batch["group"].dictionary_encode()
        starts = np.arange(len(tokens.words))
        ngram_ids = groups.indices.to_numpy()[tokens.rows]
        hashes = batch["seed"].to_numpy().view(np.uint64)[tokens.rows]
        groups = groups.dictionary
        vocab_size = max(len(tokens.vocabulary), 1)
        phrases = pa.array([b""] * len(groups), pa.large_binary())
        yield _build_count_batch(groups, phrases, ngram_ids)
        for length in range(1, self.max_words + 1):
            word_ids = tokens.words[starts + length - 1]
            hashes = mix64(hashes + tokens.hashes[word_ids])
            matched = np.flatnonzero(keys.get_indexer(hashes >> 32 - self.bits) >= 0)
            starts, hashes = starts[matched], hashes[matched]
            ngram_ids, uniques = pd.factorize(
                ngram_ids[matched].astype(np.int64) * vocab_size + word_ids[matched]
            )
            prefix_ids = uniques // vocab_size
            last_words = tokens.vocabulary.take(uniques % vocab_size)
            separator = pa.scalar(b" " * (length > 1), pa.large_binary())
            phrases = pc.binary_join_element_wise(
                phrases.take(prefix_ids), last_words, separator
            )
            groups = groups.take(prefix_ids)
            yield _build_count_batch(groups, phrases, ngram_ids)
            extendable = np.flatnonzero(
                (np.diff(starts) == 1) & ~tokens.opens[starts[:-1] + length]
            )
            starts = starts[extendable]
            hashes = hashes[extendable]
            ngram_ids = ngram_ids[extendable]


def _build_count_batch(
    groups: pa.Array, phrases: pa.Array, ngram_ids: np.ndarray
) -> pa.RecordBatch:
    counts = np.bincount(ngram_ids, minlength=len(phrases))
    return pa.record_batch(
        {"group": groups, "phrase": phrases.cast(pa.binary()), "count": counts}
    )


def _merge_counts(counts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sum_by_phrase(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by(
            ["group", "phrase"], use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")]).select(
            ["group", "phrase", "count_sum"]
        )
        return totals.rename_columns(["group", "phrase", "count"]).to_batches()

    buffer = []
    for batch in counts:
        buffer.append(batch)
        if sum(map(len, buffer)) > 2 * _MAX_BUFFERED_PHRASES:
            buffer = sum_by_phrase(buffer)
            if sum(map(len, buffer)) > _MAX_BUFFERED_PHRASES:
                yield from buffer
                buffer = []
    if buffer:
        yield from sum_by_phrase(buffer)


def _count_all(
    ngrams: _Ngrams, keys: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from ngrams.count(batch, keys.value)


def _count_blocks(
    ngrams: _Ngrams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block in group_consecutive_rows(batches, "block"):
        keys = pd.Index(unpack([]))
        for is_text, group_batches in group_consecutive_rows(block, "is_text"):
            if is_text:
                yield from (
                    counts
                    for batch in group_batches
                    for counts in ngrams.count(batch, keys)
                )
            else:
                keys = pd.Index(unpack(group_batches)).unique()
