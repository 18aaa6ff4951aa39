"""Tests for tokenization, duplicate hash detection, union-find and sampling."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fourmill.llm import components, repeats
from fourmill.llm.corpus import limit_batch_bytes, deduplicate_by_id, sample_by_id
from fourmill.llm.repeats import Occurrences, places_seen_earlier, repeated_places
from fourmill.llm.tokens import Words, mix64, shingles
from fourmill.settings import configured
from fourmill.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    shingle_set,
    find_connected_components,
    split_words,
)
from tests.support import assert_rows, physical_plan, rows

TEXTS = st.lists(st.none() | st.text("ab é東\0\t\n ", max_size=40), min_size=1)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    hashes = Words.split(pa.array(["cut off", *texts], pa.string())[1:]).hashes()
    words = [word for text in texts for word in split_words(text)]
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_shingle_set_sizes_match_reference(texts, width):
    sets = shingles(
        Words.split(pa.array(texts, pa.string())).hashes(), width
    ).distinct()
    assert sets.lengths.tolist() == [
        len(shingle_set(split_words(text), width)) for text in texts
    ]


@pytest.fixture(params=[100, 4, 2], ids=["direct", "one relay", "three relays"])
def any_route(spark, request):
    with configured(spark, {repeats.CELLS_PER_BATCH.key: request.param}):
        yield


def test_finds_duplicate_hashes_across_tasks_and_buckets(spark, crowded, any_route):
    rng = random.Random(0)
    records = [
        (n // 40, n % 40, rng.choice([0, rng.randrange(3000)])) for n in range(4000)
    ]
    df = create_local_df(
        spark, records, "id bigint, place int, value bigint"
    ).repartition(3, "id")

    def read_occurrences(batches, num_cols):
        for batch in batches:
            ids, positions, values = (column.to_numpy() for column in batch.columns)
            yield Occurrences(
                ids,
                positions,
                np.tile(mix64(values.view(np.uint64))[:, None], num_cols),
            )

    def collect_positions(runs_df):
        return {
            (row.id, start + offset)
            for row in runs_df.collect()
            for start, length in zip(row.starts, row.lengths)
            for offset in range(length)
        }

    counts = Counter(value for _, _, value in records)
    duplicates = collect_positions(
        repeated_places(df, lambda batches: read_occurrences(batches, 1), 4000)
    )
    assert duplicates == {
        (doc_id, pos) for doc_id, pos, value in records if counts[value] > 1
    }
    first_doc_by_value = {value: doc_id for doc_id, _, value in reversed(records)}
    value_at = {(doc_id, pos): value for doc_id, pos, value in records}
    later_duplicates = collect_positions(
        places_seen_earlier(df, lambda batches: read_occurrences(batches, 2), 4000)
    )
    assert {(doc_id, value_at[doc_id, pos]) for doc_id, pos in later_duplicates} == {
        (doc_id, value)
        for doc_id, _, value in records
        if first_doc_by_value[value] < doc_id
    }


def test_scatter_emits_hot_hash_once_and_balances_its_positions():
    ids = np.arange(30_000)
    hot_occurrences = Occurrences(
        ids, np.zeros_like(ids), np.full(len(ids), 7, np.uint64)
    )
    search = repeats._RepeatSearch(
        100, len(ids), repeats._SHORT_HASH_DTYPE, repeats._flag_all_repeats
    )
    positions, hashes = search.scatter([hot_occurrences])
    assert [len(cell) for cell in hashes["records"].to_pylist()] == [16]
    assert (
        max(len(cell) for cell in positions["records"].to_pylist())
        < 2 * 12 * len(ids) / 100
    )


def test_multilevel_shuffle_packs_records_densely_and_limits_skew():
    batch_size, num_buckets = 2000, 2500
    spans = repeats._plan_level_spans(num_buckets, 100)
    search = repeats._RepeatSearch(
        num_buckets,
        batch_size,
        repeats._SHORT_HASH_DTYPE,
        repeats._flag_all_repeats,
        spans,
    )

    def make_batch(batch_no):
        ids = np.arange(batch_no * batch_size, (batch_no + 1) * batch_size)
        return Occurrences(
            ids, np.zeros_like(ids), mix64(np.where(ids % 3, ids, 3).view(np.uint64))
        )

    def group_by_bucket(batches):
        table = pa.Table.from_batches(batches).combine_chunks().sort_by("bucket")
        buckets, starts, counts = np.unique(
            table["bucket"], return_index=True, return_counts=True
        )
        return [
            table.slice(*span)
            for bucket, *span in zip(buckets, starts, counts)
            if bucket >= 0
        ]

    intermediate_buckets = group_by_bucket(
        search.scatter(map(make_batch, range(num_buckets)))
    )
    final_buckets = group_by_bucket(
        batch
        for bucket in intermediate_buckets
        for batch in search.judge(0, bucket).to_batches()
    )
    assert spans == (50, 1)
    for level, tables in enumerate([intermediate_buckets, final_buckets]):
        record_counts = [
            len(repeats._unpack(table, search._layout(level))) for table in tables
        ]
        assert (
            sum(record_counts) > 20 * sum(map(len, tables))
            and max(record_counts) < 1.3 * batch_size
        )


def test_sketch_filter_applies_only_to_rare_hashes():
    keys = np.repeat(np.arange(4, dtype=np.uint64), [2, 32, 33, 500])
    sketches = mix64(np.arange(len(keys), dtype=np.uint64))
    sketches[33] = sketches[2] ^ np.uint64(0b111)
    forwarded, is_duplicate = repeats._flag_similar_repeats(3, keys, keys, sketches)
    assert np.flatnonzero(is_duplicate).tolist() == [2, *range(33, len(keys))]
    assert Counter(keys[forwarded].tolist()) == {0: 2, 1: 32, 2: 33, 3: 33}


def test_union_find_converges_quickly_on_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(10_000), 3000)
    edges = [
        *zip(nodes[:1000], nodes[1:1000]),
        *((max(nodes), node) for node in nodes[1000:2000]),
    ]
    edges += [(node, node + 1) for node in range(20_000, 21_000)] + [
        (5, 5),
        edges[0][::-1],
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with mock.patch.object(
        components, "join_lookups", wraps=components.join_lookups
    ) as join_spy:
        result_df = components.union_find(
            create_local_df(spark, edges, "a bigint, b bigint")
        )
    assert_rows(result_df, [pair for pair in expected.items() if pair[0] != pair[1]])
    assert join_spy.call_count <= 16


def test_deduplicate_by_id_keeps_one_row_per_id(spark, odd):
    assert_rows(deduplicate_by_id(odd, "text"), EDGE_CASE_TEXTS.items())
    unique_df = spark.range(5).selectExpr("id AS doc_id", "'a' AS text")
    assert "Exchange" not in physical_plan(deduplicate_by_id(unique_df, "text"))


def test_sample_is_capped_per_stratum_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "id < 7 AS rare")
    sample_df = sample_by_id(df, 100, col("rare"))
    assert_rows(sample_df.groupBy("rare").count(), [(False, 100), (True, 7)])
    assert rows(sample_df) == rows(sample_by_id(df.repartition(7), 100, col("rare")))


def test_limits_arrow_batch_bytes_unless_already_configured(spark):
    session = spark.newSession()
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit_batch_bytes(session)
    assert int(session.conf.get(key).rstrip("b")) == 4 << 20
    session.conf.set(key, 123_456)
    limit_batch_bytes(session)
    assert int(session.conf.get(key).rstrip("b")) == 123_456
