"""Tests for text operators with no SQL equivalent and for code paths specific to large inputs."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from fourmill.operators.text import keywords, naive_bayes
from fourmill.operators.text.similar_sets import most_similar_sets
from fourmill.operators.text.statistics import frequent_terms
from fourmill.operators.text.topics import assign_topics, learn_topics
from fourmill.plans import titles, titles_sql
from fourmill.settings import MEMBERS_PER_BLOCK, configured
from fourmill.sources.tables import create_local_df
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (titles.title_keywords, titles_sql.TITLE_KEYWORDS),
        (titles.genre_similarity, titles_sql.GENRE_SIMILARITY),
        (titles.search_titles_job, titles_sql.TITLE_MATCHES),
        (titles.keyword_pairs, titles_sql.KEYWORD_PAIRS),
        (titles.knn_genre_from_title, titles_sql.GENRE_FROM_SIMILAR_TITLES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_do_not_depend_on_size_limits(
    spark, odd_tables, tiny_limits, plan, sql
):
    assert_matches_sql(plan(spark, odd_tables), odd_tables, sql)


def test_input_column_names_can_match_output_column_names(spark):
    df = create_local_df(spark, [("Red red Moon", "a|a")], "word string, tag string")
    assert rows(keywords.top_keywords(df, "word", "tag")) == [("a", ["red", "moon"])]
    counts_df = keywords.keyword_counts(df, "word", "tag")
    assert rows(counts_df) == [("a", "moon", 2, 1), ("a", "red", 4, 1)]


@pytest.mark.parametrize(
    "vocabulary", [17, 46, 3000], ids=["all common", "some", "none"]
)
def test_most_similar_sets_matches_brute_force(spark, vocabulary):
    rng, words = random.Random(3), [f"w{n}" for n in range(vocabulary)]
    sizes = [rng.choice([0, 1, 2, 3, 3, 4, 5, 8, 9, 16, 17]) for _ in range(400)]
    sets = [(n, sorted(rng.sample(words, size))) for n, size in enumerate(sizes)]
    queries, candidates = sets[:50], sets[50:]
    expected = []
    for query_id, words in queries:
        scored = sorted(
            (
                -len(set(words) & set(candidate)) / len(set(words) | set(candidate)),
                candidate_id,
            )
            for candidate_id, candidate in candidates
            if set(words) & set(candidate)
        )
        expected += [
            (query_id, n, -score, i) for i, (score, n) in enumerate(scored[:4], start=1)
        ]
    df = create_local_df(spark, sets, "id bigint, words array<string>")
    with configured(spark, {MEMBERS_PER_BLOCK.key: 3}):
        result_df = most_similar_sets(df.where("id < 50"), df.where("id >= 50"), k=4)
    assert_rows(result_df, expected)


def test_search_is_exact_for_rare_and_common_words_in_short_and_long_titles(
    spark, tmp_path
):
    rng = random.Random(9)
    words = [a + b for a in "bcdfg" for b in "aeiouy"]

    def make_title():
        weights = [1 / rank for rank in range(1, len(words) + 1)]
        return " ".join(
            rng.choices(words, weights, k=rng.choice([1, 2, 2, 3, 4, 6, 25]))
        )

    movies = [(movie_id, make_title(), None) for movie_id in range(900)]
    changes = [
        (n, n, make_title(), None, False, datetime(2025, 3, 3), 1) for n in range(120)
    ]
    tables = write_tables(tmp_path, movies=movies, movie_changes=changes)
    assert_matches_sql(
        titles.search_titles_job(spark, tables), tables, titles_sql.TITLE_MATCHES
    )


def test_most_similar_sets_scales_linearly_when_long_sets_share_common_words(spark):
    words_expr = (
        "array_append(split('a b c d e f g h i j', ' '), concat('z', id)) AS words"
    )
    sets_df = spark.range(40_000).selectExpr("id", words_expr)
    result_df = most_similar_sets(
        sets_df.where("id >= 20000"), sets_df.where("id < 20000"), k=2
    )
    assert rows(result_df.groupBy("neighbour_id", "place").count()) == [
        (0, 1, 20_000),
        (1, 2, 20_000),
    ]


def test_approx_frequent_keywords_meets_error_bounds(spark, medium_tables):
    exact_counts = rows(
        run_duckdb_query(medium_tables, titles_sql.GENRE_KEYWORD_COUNTS)
    )
    totals = Counter()
    for genre, _, count, _ in exact_counts:
        totals[genre] += count
    actual = rows(titles.approx_frequent_keywords(spark, medium_tables))
    estimates = {row[:2]: row[2:] for row in actual}
    for genre, word, count, _ in exact_counts:
        if (genre, word) in estimates:
            estimate, total = estimates.pop((genre, word))
            assert total == totals[genre]
            assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total
        else:
            assert count <= 0.005 * totals[genre]
    assert not estimates


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    word_expr = "CASE WHEN id % 199 = 0 THEN 'above' WHEN id % 251 = 0 THEN 'below' ELSE string(id) END"
    words_df = spark.range(400_000).selectExpr("'tag' AS tag", f"{word_expr} AS word")
    (row,) = frequent_terms(words_df, "tag", share=0.005, tolerance=0.001).collect()
    assert row.word == "above" and abs(row.estimate - 2011) <= 200


def test_genre_classifier_beats_majority_class_baseline(spark, medium_tables):
    genres = dict(
        rows(run_duckdb_query(medium_tables, "SELECT movie_id, genres FROM movies"))
    )
    predictions = titles.genre_classifier(spark, medium_tables).collect()
    held_out = [row for row in predictions if row.hit is not None]
    baseline = sum("Drama" in genres[row.movie_id].split("|") for row in held_out)
    assert len(held_out) > 500 and all(row.movie_id % 5 == 0 for row in held_out)
    assert sum(row.hit for row in held_out) - baseline > 0.08 * len(held_out)


def test_genre_classifier_ignores_held_out_labels(spark, tmp_path):
    movies = [
        *((n, "Ghost Night", "Horror|Horror|") for n in (1, 2, 3)),
        *((n, "Long Road", "Drama") for n in (6, 7, 8, 9)),
        *((n, "Ghost", "Secret") for n in (5, 10, 15, 20)),
        (21, None, None),
        (22, "Unseen", "(no genres listed)"),
        (25, "Night", "Comedy|Horror"),
    ]
    expected = [(n, "Horror", False) for n in (5, 10, 15, 20)]
    expected += [(21, "Drama", None), (22, "Drama", None), (25, "Horror", True)]
    assert_rows(
        titles.genre_classifier(spark, write_tables(tmp_path, movies=movies)), expected
    )


def test_naive_bayes_with_empty_vocabulary_predicts_majority_class(spark, tmp_path):
    docs = [(1, [], ["a"]), (2, [], ["a", "b"])]
    df = create_local_df(
        spark, docs, "id int, keywords array<string>, labels array<string>"
    )
    naive_bayes.train(df, str(tmp_path))
    assert rows(naive_bayes.predict(df.drop("labels"), str(tmp_path))) == [
        (1, "a"),
        (2, "a"),
    ]


def test_learn_topics_recovers_synthetic_topics_regardless_of_row_order(spark):
    rng = random.Random(4)
    topic_words = [
        [f"{prefix}{n}" for n in range(12)] for prefix in ("sea", "war", "love")
    ]
    docs = [rng.sample(rng.choice(topic_words), 3) + ["story"] for _ in range(600)]
    df = create_local_df(spark, zip([*docs, [], ["odd"]]), "keywords array<string>")
    topic_rows = rows(learn_topics(df, topics=3))
    prefixes_by_topic = defaultdict(list)
    for topic_no, _, word, *_ in topic_rows:
        prefixes_by_topic[topic_no].append(word.rstrip("0123456789"))
    assert sorted(prefixes_by_topic.values()) == [
        ["love"] * 10,
        ["sea"] * 10,
        ["war"] * 10,
    ]
    assert_rows(learn_topics(df.repartition(3), topics=3), topic_rows)


def test_assign_topics_counts_all_documents_and_finds_rare_word_topic(spark):
    rng = random.Random(4)
    topic_specs = [("sea", 510, 40), ("war", 510, 40), ("rare", 600, 24)]
    docs = []
    for prefix, vocab_size, word_frequency in topic_specs:
        for _ in range(word_frequency):
            words = rng.sample([f"{prefix}{n}" for n in range(vocab_size)], vocab_size)
            docs += [words[start : start + 10] for start in range(0, vocab_size, 10)]
    assigned = rows(
        assign_topics(create_local_df(spark, zip(docs), "keywords array<string>"), 3)
    )
    assert sum(doc_count for _, doc_count, _ in assigned) == len(docs)
    counts = Counter(
        (words[0].rstrip("0123456789"), topic) for words, _, topic in assigned
    )
    assert counts["rare", 3] > 0.95 * 1440 and counts["sea", 3] + counts["war", 3] < 100


def test_title_topics_lists_ten_words_for_each_of_ten_topics(spark, small_tables):
    ranks_df = titles.title_topics(spark, small_tables).select("topic_no", "place")
    assert rows(ranks_df) == [
        (topic, rank) for topic in range(1, 11) for rank in range(1, 11)
    ]
