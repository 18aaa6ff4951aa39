"""Find duplicate hashes in a corpus that is too large to shuffle one row per hash.

Tasks pack fixed-width records into one binary cell per hash bucket, so Spark shuffles a few large
rows. Each task detects its local duplicates map-side and forwards only the records needed for
cross-task matching. Even a hot hash that makes up a third of the corpus therefore adds only a few
records per packed batch to its bucket.

With very many buckets, cells would be almost empty, so the shuffle runs in multiple levels. Each
cell then covers a span of buckets and is routed to an intermediate (relay) bucket, which detects
more duplicates and repacks the remaining records into cells for narrower spans.

A retried task must see its rows in the same order, as it does when it reads or joins stored tables.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fourmill.llm.corpus import limit_batch_bytes
from fourmill.llm.tokens import (
    Ragged,
    flag_run_starts,
    coverage_mask,
    mix64,
    concat_ranges,
    raw_bytes,
)
from fourmill.settings import PositiveIntSetting, estimate_partitions
from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

# Number of hashes that a task sorts at once.
HASHES_PER_BUCKET = PositiveIntSetting("spark.fourmill.hashesPerBucket", 500_000)

# Maximum number of packed cells per batch of hashes. Higher bucket counts require relay buckets.
CELLS_PER_BATCH = PositiveIntSetting("spark.fourmill.cellsPerBatch", 30_000)

_PACKED_SCHEMA = "bucket bigint, records binary"
_RUNS_SCHEMA = "id bigint, starts array<int>, lengths array<int>, n_places bigint"
_POSITION_DTYPE = np.dtype([("id", np.int64), ("place", np.int32)])
_SHORT_HASH_DTYPE = np.dtype([*_POSITION_DTYPE.descr, ("key", np.uint32)])
_LONG_HASH_DTYPE = np.dtype([*_SHORT_HASH_DTYPE.descr, ("check", np.uint64)])

# Maximum number of occurrences of a hash whose sketches are compared pairwise.
_MAX_SCREENED_GROUP_SIZE = 32


class Occurrences(NamedTuple):
    """Hashes, as one or two 64-bit columns, with the id and position of each occurrence."""

    ids: np.ndarray
    places: np.ndarray
    hashes: np.ndarray


Reader = Callable[[Iterable[pa.RecordBatch]], Iterable[Occurrences]]

# Maps ids and hash columns to two masks: the records to forward, and the records that are repeats.
_MatchRule = Callable[..., tuple[np.ndarray, np.ndarray]]


def repeated_places(df: DataFrame, read: Reader, expected: int) -> DataFrame:
    """Find positions whose hash occurs more than once, with a false positive rate of about 0.01%.

    ``read`` converts a task's batches to occurrences, and ``expected`` estimates their total count.
    Returns ``id, starts, lengths, n_places``: the run-length encoded matching positions per id.
    """
    return _search_repeats(df, read, expected, _SHORT_HASH_DTYPE, _flag_all_repeats)


def places_seen_earlier(df: DataFrame, read: Reader, expected: int) -> DataFrame:
    """Like ``repeated_places``, but match exactly when both hashes occur under a smaller id.

    If an id has the same hashes at several positions, at least one of them is returned.
    """
    return _search_repeats(df, read, expected, _LONG_HASH_DTYPE, _flag_later_repeats)


def find_similar_positions(
    df: DataFrame, read: Reader, expected: int, distance: int
) -> DataFrame:
    """Like ``repeated_places``, but each hash is paired with a 64-bit sketch.

    A repeat matches if the Hamming distance between the two sketches is at most ``distance``, or
    if the hash is too frequent for pairwise comparison.
    """
    return _search_repeats(
        df, read, expected, _LONG_HASH_DTYPE, partial(_flag_similar_repeats, distance)
    )


def expand_run_positions(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """Expand the runs in ``starts`` and ``lengths`` to flat indices, given the row ``offsets``."""
    starts = Ragged.from_arrow(batch["starts"])
    lengths = Ragged.from_arrow(batch["lengths"])
    return concat_ranges(offsets[starts.rows] + starts.values, lengths.values)


def _search_repeats(
    df: DataFrame, read: Reader, expected: int, record_dtype: np.dtype, rule: _MatchRule
) -> DataFrame:
    spark = df.sparkSession
    limit_batch_bytes(spark)
    bucket_size = HASHES_PER_BUCKET.of(spark)
    # Smaller buckets make use of idle cores, but very small ones lose the benefit of packing.
    n_buckets = max(
        expected // bucket_size, estimate_partitions(spark, 8 * expected, bucket_size)
    )
    search = _RepeatSearch(
        n_buckets,
        bucket_size,
        record_dtype,
        rule,
        _plan_level_spans(n_buckets, CELLS_PER_BATCH.of(spark)),
    )
    packed_df = df.mapInArrow(
        lambda batches: search.scatter(read(batches)), _PACKED_SCHEMA
    )
    for level in range(len(search.spans)):
        packed_df = _apply_by_bucket(
            packed_df, partial(search.judge, level), _PACKED_SCHEMA
        )
    for level in range(1, len(search.spans)):
        packed_df = _apply_by_bucket(
            packed_df, partial(search.deal, level), _PACKED_SCHEMA
        )
    return _apply_by_bucket(packed_df, _encode_runs, _RUNS_SCHEMA)


def _apply_by_bucket(
    packed_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return packed_df.groupBy("bucket").applyInArrow(lambda bucket: func(bucket), schema)


def _plan_level_spans(n_buckets: int, max_fanout: int) -> tuple[int, ...]:
    """Return the buckets per cell at each level, using the fewest levels and an even fan-out."""
    n_levels = max(1, math.ceil(math.log(n_buckets, max(max_fanout, 2))))
    fanout = math.ceil(n_buckets ** (1 / n_levels))
    return tuple(fanout**level for level in reversed(range(n_levels)))


@dataclass(frozen=True)
class _RepeatSearch:
    """The shuffle stages of a duplicate hash search.

    Non-negative buckets hold hashes to compare. Negative buckets hold matched positions,
    partitioned by id.
    """

    buckets: int
    batch_size: int
    layout: np.dtype
    rule: _MatchRule
    spans: tuple[int, ...] = (1,)

    def scatter(self, chunks: Iterable[Occurrences]) -> Iterator[pa.RecordBatch]:
        for ids, positions, hashes in _buffer_occurrences(chunks, self.batch_size):
            key, *check = np.ascontiguousarray(hashes.reshape(len(ids), -1).T)
            should_forward, is_repeat = self.rule(ids, key, *check)
            yield self._found(0, ids[0], ids[is_repeat], positions[is_repeat])
            columns = [
                column[should_forward]
                for column in (ids, positions, key.astype(np.uint32), *check)
            ]
            yield self._sent(
                0, ids[0], (key[should_forward] >> 32) * self.buckets >> 32, columns
            )

    def judge(self, level: int, bucket: pa.Table) -> pa.Table:
        """Find the repeats in a bucket. Relay buckets also forward records to the next level."""
        bucket_id = bucket["bucket"][0].as_py()
        if bucket_id < 0:
            return bucket
        records = _unpack(bucket, self._layout(level))
        columns = [np.ascontiguousarray(records[name]) for name in self.layout.names]
        ids, positions, key, *check = columns
        if self.spans[level] == 1:
            _, is_repeat = self.rule(ids, key, *check)
            return pa.table(
                self._found(0, bucket_id, ids[is_repeat], positions[is_repeat])
            )
        target_buckets = records["home"].astype(np.uint64)
        should_forward, is_repeat = self.rule(ids, target_buckets << 32 | key, *check)
        forwarded = self._sent(
            level + 1,
            bucket_id,
            target_buckets[should_forward],
            [column[should_forward] for column in columns],
        )
        return pa.Table.from_batches(
            [self._found(0, bucket_id, ids[is_repeat], positions[is_repeat]), forwarded]
        )

    def deal(self, level: int, bucket: pa.Table) -> pa.Table:
        """Repack a relay bucket's matched positions into cells for the given level."""
        records = _unpack(bucket, _POSITION_DTYPE)
        bucket_id = bucket["bucket"][0].as_py()
        return pa.table(self._found(level, bucket_id, records["id"], records["place"]))

    def _layout(self, level: int) -> np.dtype:
        """Return a level's record dtype. Relay levels add the final target bucket as ``home``."""
        return np.dtype(
            self.layout.descr + [("home", np.uint32)] * (self.spans[level] > 1)
        )

    def _sent(
        self, level: int, sender_id: int, target_buckets: np.ndarray, columns: list
    ) -> pa.RecordBatch:
        record_dtype = self._layout(level)
        buckets = _choose_relay_buckets(target_buckets, self.spans[level], sender_id)
        return _pack(
            buckets, [*columns, target_buckets][: len(record_dtype)], record_dtype
        )

    def _found(
        self, level: int, sender_id: int, ids: np.ndarray, positions: np.ndarray
    ) -> pa.RecordBatch:
        buckets = _choose_relay_buckets(
            mix64(ids.view(np.uint64)) % self.buckets, self.spans[level], sender_id
        )
        return _pack(-1 - buckets.view(np.int64), [ids, positions], _POSITION_DTYPE)


def _choose_relay_buckets(
    target_buckets: np.ndarray, span: int, sender_id: int
) -> np.ndarray:
    """Map each target bucket to the relay bucket that this sender uses for the target's whole span.

    Senders hash to different relays, so a relay gets about the same load as a regular bucket. The
    choice is independent of cell contents, so it is deterministic across task retries.
    """
    if span == 1:
        return target_buckets
    span_starts = target_buckets - target_buckets % span
    return (
        span_starts
        + mix64(span_starts ^ mix64(np.array([sender_id], np.int64).view(np.uint64)))
        % span
    )


def _flag_all_repeats(
    ids: np.ndarray, key: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key)
    is_first = flag_run_starts(key[order])
    return _restore_order(order, is_first), _restore_order(
        order, ~(is_first & np.append(is_first[1:], True))
    )


def _flag_later_repeats(
    ids: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, *keys))
    is_first = flag_run_starts(*(key[order] for key in keys))
    return _restore_order(order, is_first), _restore_order(
        order, ids[order] > ids[order[is_first]][np.cumsum(is_first) - 1]
    )


def _flag_similar_repeats(
    distance: int, ids: np.ndarray, key: np.ndarray, sketch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key)
    key, sketch = key[order], sketch[order]
    is_repeat, is_excess = np.zeros((2, len(key)), bool)
    left = np.flatnonzero(key[:-1] == key[1:])
    for gap in range(1, _MAX_SCREENED_GROUP_SIZE + 1):
        matches = left[np.bitwise_count(sketch[left] ^ sketch[left + gap]) <= distance]
        is_repeat[matches] = is_repeat[matches + gap] = True
        hot_key_starts = left
        left = left[left + gap + 1 < len(key)]
        left = left[key[left] == key[left + gap + 1]]
    # Forward enough occurrences of a hot hash for the target bucket to also detect it as hot.
    is_excess[left + _MAX_SCREENED_GROUP_SIZE + 1] = True
    is_repeat |= coverage_mask(
        hot_key_starts, hot_key_starts + _MAX_SCREENED_GROUP_SIZE + 1, len(key)
    )
    return ~_restore_order(order, is_excess), _restore_order(order, is_repeat)


def _restore_order(order: np.ndarray, flags: np.ndarray) -> np.ndarray:
    restored = np.zeros(len(order), bool)
    restored[order[flags]] = True
    return restored


def _buffer_occurrences(
    chunks: Iterable[Occurrences], batch_size: int
) -> Iterator[Occurrences]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk.ids)
        if count >= batch_size:
            yield Occurrences(*map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield Occurrences(*map(np.concatenate, zip(*buffer)))


def _pack(
    bucket: np.ndarray, columns: list[np.ndarray], record_dtype: np.dtype
) -> pa.RecordBatch:
    bucket = bucket.astype(np.int64)
    # A narrow dtype lets NumPy use radix sort, and a stable sort keeps the ids compressible.
    sort_key = np.abs(bucket).astype(np.min_scalar_type(np.abs(bucket).max(initial=0)))
    order = np.argsort(sort_key, kind="stable")
    records = np.rec.fromarrays(columns, dtype=record_dtype).take(order)
    starts = np.flatnonzero(flag_run_starts(sort_key[order]))
    offsets = (np.append(starts, len(order)) * record_dtype.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    cells = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch({"bucket": bucket[order[starts]], "records": cells})


def _unpack(bucket: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    buffers = [raw_bytes(chunk).values for chunk in bucket["records"].chunks]
    return np.concatenate(buffers).view(record_dtype)


def _encode_runs(bucket: pa.Table) -> pa.Table:
    records = _unpack(bucket, _POSITION_DTYPE)
    records = records.take(np.lexsort((records["place"], records["id"])))
    records = records.compress(flag_run_starts(records["id"], records["place"]))
    ids, positions = records["id"], records["place"]
    starts = np.flatnonzero(flag_run_starts(ids, positions - np.arange(len(positions))))
    lengths = np.diff(starts, append=len(positions)).astype(np.int32)
    positions_by_id = Ragged(
        positions, np.append(np.flatnonzero(flag_run_starts(ids)), len(ids))
    )
    return pa.table(
        {
            "id": ids[positions_by_id.offsets[:-1]],
            "starts": positions_by_id.pick(starts).to_arrow(),
            "lengths": positions_by_id.pick(starts, lengths).to_arrow(),
            "n_places": positions_by_id.lengths,
        }
    )
