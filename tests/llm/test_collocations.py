import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fourmill.llm import collocations, plans, plans_sql
from fourmill.llm.collocations import mine_collocations, top_collocations
from fourmill.llm.misra_gries import MisraGriesSummary, find_frequent_keys, unpack
from fourmill.llm.ngrams import COUNTERS_PER_SUMMARY, TEXT_BYTES_PER_BLOCK
from fourmill.operators.skew import materialize_and_measure
from fourmill.settings import configured
from fourmill.sources.tables import create_local_df
from tests.support import TINY_LIMITS, assert_matches_sql, assert_rows, rows

NO_BROADCAST = TINY_LIMITS | {
    COUNTERS_PER_SUMMARY.key: 1000,
    TEXT_BYTES_PER_BLOCK.key: 5000,
}


def reference_collocations(texts, min_count, max_words=5, nested_percent=100):
    counts, totals = Counter(), Counter()
    for lang, text in texts:
        lang, lowered = "und" if lang is None else lang, (
            text or ""
        ).encode().lower().decode()
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    nested = {
        (lang, words[i:j])
        for (lang, words), count in frequent.items()
        for i in range(len(words))
        for j in range(i + 1, len(words) + 1)
        if j - i < len(words)
        and 100 * count >= nested_percent * counts[lang, words[i:j]]
    }
    for lang, words in frequent.keys() - nested:
        count, total = frequent[lang, words], totals[lang]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * count * total // (split[0] * split[1])
        )
        yield lang, " ".join(
            words
        ), count, left, right, total, 1000 * count * total // (left * right)


def make_random_corpus(n_docs):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(400)] + ["É", "é", "no break", "nul\0"]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    phrases = [
        "New York",
        "new\tYORK  times",
        "la " * 6,
        "a b c d e f g",
        "É é",
        ".",
        "!\r\n",
    ]
    for _ in range(n_docs):
        parts = rng.choices(words, weights, k=40) + rng.choices(phrases, k=5)
        yield rng.choice(["en", "en", "fr", None, "und", ""]), " ".join(
            rng.sample(parts, 45)
        )


@settings(max_examples=100, deadline=None, database=None)
@given(
    streams=st.lists(
        st.lists(st.integers(0, 7) | st.integers(0, 99), min_size=1), min_size=1
    ),
    threshold=st.integers(1, 12),
)
def test_merged_summaries_retain_all_frequent_keys(streams, threshold):
    exact_counts = Counter(key for stream in streams for key in stream)
    capacity = exact_counts.total() // threshold + 1
    merged = MisraGriesSummary(capacity, threshold)
    for stream in streams:
        summary = MisraGriesSummary(capacity, threshold)
        for key in stream:
            summary.merge(np.array([key << 32 | 1], np.uint64))
        merged.merge(summary.counters, summary.error)
    assert len(merged.counters) <= capacity and merged.error < threshold
    candidates = set(merged.possibly_full().tolist())
    assert {key for key in exact_counts if exact_counts[key] >= threshold} <= candidates
    assert all(exact_counts[key] >= threshold - merged.error for key in candidates)


def test_keeps_frequent_key_spread_across_partitions_and_drops_rare_keys(spark):
    key_expr = "CASE WHEN id % 3 = 1 THEN 5 WHEN id % 6000 = 0 THEN 7 ELSE 10 + id * 14000 END AS key"
    keys_df = spark.range(600_000, numPartitions=10).selectExpr(key_expr)
    result_df = find_frequent_keys(
        keys_df, lambda batch: batch["key"].to_numpy().astype("uint64"), 2, 100
    )
    assert sorted(unpack(result_df.toArrow().to_batches())) == [5, 7]


@pytest.mark.parametrize(
    "limits, options",
    [({}, (5, 5, 100)), (NO_BROADCAST, (5, 5, 100)), ({}, (12, 3, 60))],
)
def test_collocations_match_brute_force_reference(spark, limits, options):
    texts = list(make_random_corpus(400)) + [("en", "the same line again")] * 200
    docs_df = create_local_df(spark, texts, "lang string, text string").repartition(
        3, "text"
    )
    expected = list(reference_collocations(texts, *options))
    with configured(spark, limits):
        assert_rows(mine_collocations(docs_df, "lang", *options), expected)
    assert {len(row[1].split(" ")) for row in expected} == set(range(2, options[1] + 1))


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 7 * 10**13 + 3
    total = 10**16 + 9
    counts = [
        ("en", "x y", count),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "", total),
    ]
    counts = materialize_and_measure(
        create_local_df(spark, counts, "group string, phrase string, count bigint")
    )
    with mock.patch.object(collocations, "count_frequent_ngrams", return_value=counts):
        result_df = mine_collocations(
            create_local_df(spark, [], "lang string, text string")
        )
    assert rows(result_df) == [
        ("en", "x y", count, left, right, total, 1000 * count * total // (left * right))
    ]


def test_breaks_ties_by_count_then_byte_order(spark):
    scored = [
        ("～ a", 5, 9),
        ("🙂 a", 5, 9),
        ("z z", 6, 9),
        ("top one", 1, 10),
        ("a a", 9, 8),
    ]
    scored_df = create_local_df(spark, scored, "phrase string, count int, score int")
    top_df = top_collocations(scored_df.withColumn("group", lit("en")), 3).select(
        "place", "phrase"
    )
    assert rows(top_df) == [(1, "top one"), (2, "z z"), (3, "～ a")]


def test_plan_matches_sql(spark, medium_tables):
    result_df = plans.language_collocations(spark, medium_tables)
    assert result_df.count() > 20
    assert_matches_sql(result_df, medium_tables, plans_sql.LANGUAGE_COLLOCATIONS)


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS])
def test_edge_case_rows(spark, odd, limits):
    odd = odd.withColumns(
        dict.fromkeys("group phrase seed block part keys cut".split(), lit(1))
    )
    expected = list(reference_collocations(odd.select("lang", "text").collect(), 3))
    with configured(spark, limits):
        assert_rows(mine_collocations(odd, min_count=3), expected)
    assert expected


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"], ["too rare"]])
def test_no_frequent_phrases(spark, any_limits, texts):
    docs_df = create_local_df(
        spark, [("en", text) for text in texts], "lang string, text string"
    )
    assert mine_collocations(docs_df).collect() == []
