import random
from collections import Counter

import numpy as np
import pytest

from fourmill.llm.language import LanguageFilters, fit_language_filters
from fourmill.sources.tables import create_local_df
from tests.llm.support import make_documents_df

SCHEMA = "doc_id bigint, text string, lang string"

# Ten synthetic languages with overlapping alphabets, enough to need a multi-byte bitmask.
ALPHABETS = {f"l{n}": "abcdefghijklmnopqrstuvwx"[2 * n : 2 * n + 6] for n in range(8)}
ALPHABETS |= {"greek": "αβγδεζ", "han": "東京大阪山川"}


def make_synthetic_text(language, seed, n_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(n_words)
    )


def predict_languages(filters, docs_df):
    return (
        docs_df.withColumn("guess", filters.identify("text"))
        .select("doc_id", "guess.*")
        .collect()
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, make_synthetic_text(lang, n), lang)
        for n, lang in enumerate(list(ALPHABETS) * 20)
    ]
    noisy_rows = [
        (1000 + n, make_synthetic_text("l0", n, 5), lang)
        for n, lang in enumerate(ALPHABETS)
    ]
    return fit_language_filters(create_local_df(spark, rows + noisy_rows, SCHEMA))


def test_identifies_language_of_unseen_texts_case_insensitively(spark, filters):
    languages = list(ALPHABETS) * 3
    texts = {
        n: make_synthetic_text(lang, 500 + n, 12).upper()
        for n, lang in enumerate(languages)
    }
    predictions = predict_languages(filters, make_documents_df(spark, texts))
    assert all(
        row.lang_pred == languages[row.doc_id] and 0.3 < row.score <= 1
        for row in predictions
    )


def test_predictions_and_scores_match_exact_set_reference(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[i : i + n] for n in (2, 4) for i in range(len(text) + 3 - n)
        ]

    texts = {
        lang: make_synthetic_text(lang, 1, 300) + " " + make_synthetic_text("l0", 2, 3)
        for lang in ALPHABETS
    }
    counts = {lang: Counter(extract_ngrams(text)) for lang, text in texts.items()}
    freqs_by_lang = {
        lang: {g: n / c.total() for g, n in c.items()} for lang, c in counts.items()
    }
    ngram_sets = {
        lang: {
            g
            for g in freqs
            if 4 * freqs[g] >= max(other.get(g, 0) for other in freqs_by_lang.values())
        }
        for lang, freqs in freqs_by_lang.items()
    }
    train_rows = [(n, texts[lang], lang) for n, lang in enumerate(texts)]
    filters = fit_language_filters(create_local_df(spark, train_rows, SCHEMA))
    test_texts = [
        make_synthetic_text(lang, 3) + " " + make_synthetic_text("l4", 4, 9)
        for lang in ALPHABETS
    ]
    for doc_id, lang_pred, score in predict_languages(
        filters, make_documents_df(spark, dict(enumerate(test_texts)))
    ):
        hits = Counter(
            lang
            for g in extract_ngrams(test_texts[doc_id])
            for lang in ngram_sets
            if g in ngram_sets[lang]
        )
        assert lang_pred == max(hits, key=hits.get)
        assert score == pytest.approx(hits[lang_pred] / hits.total(), abs=0.005)


def test_model_fits_1000_languages_within_size_limit(spark):
    def make_text(language, seed):
        letters = [
            chr(0x4E00 + n) for n in random.Random(language).sample(range(300), 5)
        ]
        return "".join(random.Random(seed).choices([*letters, " "], k=200))

    train_df = create_local_df(
        spark, [(n, make_text(n, 0), str(n)) for n in range(1000)], SCHEMA
    )
    filters = fit_language_filters(train_df, max_filter_bytes=1 << 20)
    predictions = predict_languages(
        filters, make_documents_df(spark, {n: make_text(n, 1) for n in range(1000)})
    )
    assert filters.slices.nbytes <= 1 << 20
    assert sum(row.lang_pred == str(row.doc_id) for row in predictions) == 1000


def test_prediction_uses_full_text(spark, filters):
    text = (
        make_synthetic_text("greek", 1, 20_000)
        + " "
        + make_synthetic_text("l3", 2, 30_000)
    )
    assert (
        predict_languages(filters, make_documents_df(spark, {1: text}))[0].lang_pred
        == "l3"
    )


def test_saturated_filter_false_positives_do_not_change_prediction(spark, filters):
    slices = filters.slices.copy()
    index = filters.languages.index("han")
    slices[index // 8, np.random.default_rng(0).random(slices.shape[1]) < 0.93] |= (
        1 << index % 8
    )
    noisy_filters = LanguageFilters(filters.languages, filters.orders, slices)
    assert noisy_filters.false_positive_rates[index] == pytest.approx(0.8, abs=0.01)
    unknown_text = "".join(random.Random(0).choices("абвгдежзиклмн", k=800))
    text = f"{make_synthetic_text('greek', 7, 300)} {unknown_text}"
    assert (
        predict_languages(noisy_filters, make_documents_df(spark, {1: text}))[
            0
        ].lang_pred
        == "greek"
    )


def test_edge_case_rows(odd):
    predictions = predict_languages(fit_language_filters(odd), odd)
    has_letters = [any(map(str.isalpha, row.text or "")) for row in odd.collect()]
    assert [row.lang_pred for row in predictions] == [
        "xx" if flag else "und" for flag in has_letters
    ]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_empty_input(odd, filters):
    assert predict_languages(filters, odd.limit(0)) == []
    assert {
        row[1:] for row in predict_languages(fit_language_filters(odd.limit(0)), odd)
    } == {("und", 0)}
