import random
from unittest import mock

import pytest

from fourmill.llm import substrings
from fourmill.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_documents_df,
    make_random_words,
    split_words,
)


def reference_substring_dedup(texts, window_size):
    seen_ngrams, results = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for n in range(window_size)
        }
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc_id] = (retained_words, len(words), len(removed_positions))
        seen_ngrams.update(ngrams)
    return results


def collect_results(df):
    return {
        row.doc_id: (split_words(row.text), row.n_words, row.n_removed)
        for row in df.collect()
    }


def test_reports_removed_spans_and_preserves_surrounding_whitespace(spark):
    texts = {1: "a b c d", 2: "x\ta b\n c  y b c d", 3: "p q r p q r", 4: "A b c"}
    result_df = remove_repeated_passages(make_documents_df(spark, texts), window=3)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert rows_by_id[2].text == "x\t  y " and rows_by_id[2].removed == [(1, 3), (5, 3)]
    assert all(
        rows_by_id[doc_id].text == texts[doc_id] and not rows_by_id[doc_id].removed
        for doc_id in (1, 3, 4)
    )


def test_passages_near_window_size_match_reference(spark, crowded):
    passage = make_random_words(0, 200)
    texts = [
        passage,
        ["same"] * 70,
        replace_words(passage, 49, 100),
        passage[:25] + passage[26:51],
    ]
    texts += [
        make_random_words(n, n % 7)
        + passage[n : 2 * n]
        + make_random_words(1000 + n, n % 5)
        for n in range(45, 55)
    ]
    texts += [
        make_random_words(n, 9) + passage[:60] + ["gap"] + passage[:60]
        for n in range(100, 140)
    ]
    texts += [
        ["same"] * 49,
        ["same"] * 120 + ["gap"] + ["same"] * 50,
        make_random_words(7, 60) * 2,
    ]
    texts = dict(enumerate(map(" ".join, texts)))
    assert collect_results(
        remove_repeated_passages(make_documents_df(spark, texts))
    ) == reference_substring_dedup(texts, 50)


@pytest.mark.parametrize("window, shortest", [(9, 1), (8, 4), (1, 13)])
def test_random_texts_with_small_vocabulary_match_reference(
    spark, crowded, window, shortest
):
    ids = random.Random(0).sample(range(-500, 500), 80)
    texts = {
        doc_id: " ".join(make_random_words(doc_id + 500, doc_id % 60, vocabulary=3))
        for doc_id in ids
    }
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), window, shortest
    )
    assert collect_results(result_df) == reference_substring_dedup(texts, window)


def test_doubling_stops_early_when_no_candidates_remain(spark):
    texts = {doc_id: " ".join(make_random_words(doc_id, 80)) for doc_id in range(5)}
    with mock.patch.object(substrings, "places_seen_earlier") as last_level_mock:
        assert collect_results(
            remove_repeated_passages(make_documents_df(spark, texts))
        ) == reference_substring_dedup(texts, 50)
    last_level_mock.assert_not_called()


def test_edge_case_rows(odd):
    assert collect_results(remove_repeated_passages(odd)) == reference_substring_dedup(
        EDGE_CASE_TEXTS, 50
    )


def test_empty_input(odd):
    assert remove_repeated_passages(odd.limit(0)).collect() == []
