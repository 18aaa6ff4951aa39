"""Correctness and scaling tests for BM25 and Jaccard similarity search on long titles."""

import math
import random
from collections import Counter, defaultdict

from fourmill.operators.text.best_first import (
    FIRST_WAVE_SIZE,
    SHARD_SIZE,
    WAVE_GROWTH_FACTOR,
)
from fourmill.operators.text.search import best_matches, build_index
from fourmill.operators.text.similar_sets import most_similar_sets
from fourmill.sources.scratch import materialize
from fourmill.sources.tables import create_local_df
from tests.support import assert_rows

WORDS = [f"w{n}" for n in range(2000)]
ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]


def naive_join_candidates(queries, docs):
    """Return, for each query, the IDs of the documents that share at least one word with it."""
    postings = defaultdict(set)
    for doc_id, words in enumerate(docs):
        for word in words:
            postings[word].add(doc_id)
    return [set().union(*(postings[word] for word in words)) for words in queries]


def run_verified_text_search(spark, queries, docs):
    """Run a BM25 search, verify it against brute-force scoring and return its metrics."""
    avg_length = sum(map(len, docs)) / len(docs)
    doc_freq = Counter(w for doc in docs for w in set(doc))
    impacts = defaultdict(list)
    for doc_id, words in enumerate(docs):
        for word, tf in Counter(words).items():
            idf = math.log(
                1 + (len(docs) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            impact = (
                idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(words) / avg_length))
            )
            impacts[word].append((doc_id, impact))
    expected, metrics = [], Counter()
    for query_id, words in enumerate(queries):
        scores = Counter()
        for word in set(words):
            for doc_id, impact in impacts[word]:
                scores[doc_id] += impact
            metrics["joined"] += len(impacts[word])
        top_ids = sorted(
            scores, key=lambda doc_id: (-round(scores[doc_id], 6), doc_id)
        )[:10]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    index = build_index(
        create_local_df(spark, enumerate(docs), "id long, keywords array<string>")
    )
    queries_df = create_local_df(
        spark, enumerate(queries), "query long, keywords array<string>"
    )
    assert_rows(best_matches(queries_df, materialize(index), work=metrics), expected)
    return metrics


def run_verified_similarity_search(spark, queries, sets, k):
    """Run a top-k Jaccard search, verify it against brute-force scoring and return its metrics."""
    expected, metrics = [], Counter()
    for query_id, (words, candidates) in enumerate(
        zip(queries, naive_join_candidates(queries, sets))
    ):
        top_k = sorted(
            (-len(words & sets[n]) / len(words | sets[n]), n) for n in candidates
        )[:k]
        expected += [
            (query_id, n, -score, rank)
            for rank, (score, n) in enumerate(top_k, start=1)
        ]
        metrics["joined"] += sum(len(words & sets[n]) for n in candidates)
    schema = "id long, words array<string>"
    dfs = (
        create_local_df(spark, enumerate(map(sorted, side)), schema)
        for side in (queries, sets)
    )
    assert_rows(most_similar_sets(*dfs, k, metrics), expected)
    return metrics


def test_scored_pairs_scale_roughly_linearly_with_input_size(spark):
    rng = random.Random(1)
    titles = [
        rng.choices(WORDS, ZIPF_WEIGHTS, k=rng.choice([2, 3, 4, 6, 40]))
        for _ in range(8800)
    ]
    half = run_verified_text_search(spark, titles[-400:], titles[:4000])
    full = run_verified_text_search(spark, titles[-800:], titles[:8000])
    assert (
        full["joined"] > 3.5 * half["joined"] and full["scored"] < 2.5 * half["scored"]
    )
    assert full["scored"] < full["joined"] / 30 and full["bounded"] < full["joined"] / 5


def test_prunes_long_titles_with_tied_scores(spark):
    titles = [[*WORDS[:12], f"own{n}"] for n in range(1600)]
    metrics = run_verified_text_search(spark, titles[1400:], titles[:1500])
    assert metrics["scored"] <= 200 * 11 and metrics["bounded"] <= 200 * 121


def test_score_bounds_prune_large_sets_sharing_mid_frequency_words(spark):
    rng = random.Random(2)
    sets = [set(rng.sample(WORDS[:300], rng.randint(10, 16))) for _ in range(8400)]
    metrics = run_verified_similarity_search(spark, sets[8000:], sets[:8000], 15)
    # The first wave has no pruning threshold. Each later wave should score about
    # k * WAVE_GROWTH_FACTOR pairs per query.
    max_per_query = (
        FIRST_WAVE_SIZE + SHARD_SIZE + (metrics["waves"] - 1) * 15 * WAVE_GROWTH_FACTOR
    )
    assert metrics["waves"] <= 3 and metrics["scored"] < min(
        400 * max_per_query, metrics["joined"] / 8
    )


def test_query_with_close_neighbours_looks_up_only_rarest_words(spark):
    rng = random.Random(3)
    clusters = [rng.sample(WORDS[:300], 20) for _ in range(500)]
    sets = [
        {*rng.sample(clusters[n % 500], 19), rng.choice(WORDS[:300])}
        for n in range(4200)
    ]
    metrics = run_verified_similarity_search(spark, sets[4000:], sets[:4000], 5)
    assert metrics["bounded"] < metrics["joined"] / 8
