"""Tests for the quality and toxicity classifiers."""

import random
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pytest

from fourmill.llm import quality, toxicity
from fourmill.llm.paired_logistic import RIDGE
from fourmill.llm.quality import (
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)
from fourmill.llm.toxicity import fit_toxicity_model
from fourmill.sources.tables import create_local_df
from tests.llm.support import make_documents_df, make_random_words
from tests.support import rows


def make_labels_df(spark, labels):
    return create_local_df(spark, labels, "doc_id bigint, label int")


def score_texts(spark, model, texts):
    docs_df = make_documents_df(spark, dict(enumerate(texts)))
    return np.array(
        [score for _, score in rows(docs_df.select("doc_id", model.score("text")))]
    )


def middling(number):
    """Return (text, label), positive only for medium-length words, so classes are not linearly separable."""
    rng = random.Random(number)
    word_length = (2, 6, 14)[number % 3]
    words = [
        "".join(rng.choices("abcdefghij", k=word_length))
        for _ in range(rng.randint(20, 90))
    ]
    return " ".join(words), int(word_length == 6)


def test_distributed_quality_fit_matches_ridge_regression(spark, monkeypatch):
    monkeypatch.setattr(quality, "_ROWS_PER_TASK", 50)
    texts, labels = zip(*map(middling, range(400)))
    docs_df = make_documents_df(spark, dict(enumerate(texts)))
    model = fit_quality_model(docs_df, make_labels_df(spark, enumerate(labels[:300])))
    features = model.features(document_statistics(pa.array(texts[:300])))
    residuals = np.array(labels[:300]) - 1 / 3 - features @ model.weights
    assert features.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)
    assert np.abs(score_texts(spark, model, texts[300:]) - labels[300:]).max() < 0.3


def plain_statistics(text):
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    trigrams = [tuple(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
    char_predicates = [
        str.islower,
        str.isupper,
        str.isdigit,
        str.isspace,
        ".,".count,
        "#!".count,
    ]
    ratios = [
        *(sum(map(predicate, text)) / len(text) for predicate in char_predicates),
        sum(len(word) <= 3 for word in words) / len(words),
        sum(a == b for a, b in pairwise(words)) / len(words),
        *(1 - len(set(items)) / len(items) for items in (words, trigrams, lines)),
    ]
    return [*np.log1p([len(words), len("".join(words)) / len(words)]), *np.sqrt(ratios)]


def reference_isotonic_fit(bins, scores, labels):
    """Compute the isotonic regression knots using the min-max formula."""
    bin_ids = np.unique(bins)
    spans = combinations_with_replacement(bin_ids, 2)
    span_means = {(a, b): labels[(a <= bins) & (bins <= b)].mean() for a, b in spans}
    fitted_by_bin = {
        bin_id: min(
            max(span_means[a, b] for a in bin_ids[bin_ids <= bin_id])
            for b in bin_ids[bin_ids >= bin_id]
        )
        for bin_id in bin_ids
    }
    fitted = np.array([fitted_by_bin[bin_id] for bin_id in bins])
    # A pool ends wherever the cumulative sums of the fitted values and the labels are equal.
    pool_ends = [
        bin_id
        for bin_id in bin_ids
        if abs((fitted - labels)[bins <= bin_id].sum()) < 1e-9
    ]
    pools = np.searchsorted(pool_ends, bins)
    return [
        np.bincount(pools, values) / np.bincount(pools) for values in (scores, fitted)
    ]


def test_quality_scores_match_end_to_end_reference(spark, monkeypatch):
    monkeypatch.setattr(quality, "_ROWS_PER_TASK", 25)
    rng, tokens = random.Random(0), [
        "a",
        "river,",
        "Stone",
        "of",
        "42",
        "##!",
        "ends.\n",
        "LOUD",
    ]
    texts = [
        " ".join(
            rng.choices(tokens, [rng.random() for _ in tokens], k=rng.randint(1, 60))
        )
        for _ in range(120)
    ]
    labels = np.array(
        [text.count("#") < 0.2 * rng.random() * len(text) for text in texts[:80]]
    )
    labels_df = make_labels_df(spark, enumerate(labels.astype(int).tolist()))
    model = fit_quality_model(
        make_documents_df(spark, dict(enumerate(texts))), labels_df, n_frequencies=16
    )

    statistics = np.array(list(map(plain_statistics, texts)))
    scaled = (statistics - statistics[:80].mean(axis=0)) / statistics[:80].std(
        axis=0
    ).clip(0.01)
    angles = scaled.clip(-5, 5) @ model.features.frequencies
    features = np.hstack([np.cos(angles), np.sin(angles)]) / 4
    centred = labels - labels.mean()

    def fit_ridge(train_indices):
        stacked = np.vstack([features[train_indices], np.sqrt(0.1) * np.eye(32)])
        return np.linalg.lstsq(
            stacked, np.append(centred[train_indices], np.zeros(32))
        )[0]

    held_out_scores = np.array(
        [features[n] @ fit_ridge(np.delete(np.arange(80), n)) for n in range(80)]
    )
    curve = reference_isotonic_fit(
        np.floor(250 * held_out_scores).clip(-251, 250), held_out_scores, labels
    )
    expected = np.interp(features @ fit_ridge(np.arange(80)), *curve)
    assert len(set(expected)) > 3
    assert score_texts(spark, model, texts) == pytest.approx(expected, abs=1e-7)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    features = quality.FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 4000))
    )
    points = rng.normal(size=(20, 3))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features(points) @ features(points).T == pytest.approx(kernel, abs=0.05)


def test_isotonic_regression_pools_adjacent_violators():
    knots, values = fit_isotonic_curve(
        [(1, 0, 0.0), (1, 1, 1.0), (3, 0, 6.0), (2, 2, 6.0)]
    )
    assert knots.tolist() == [0, 1.75, 3] and values.tolist() == [0, 0.25, 1]


def test_counterfactual_pairing_flags_insults_but_not_neutral_mentions(spark):
    # Synthetic data with sampling bias: one identity group appears only in toxic examples.
    texts, labels = {}, []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        words = (
            make_random_words(doc_id, 8, 50)
            + [f"slur{doc_id // 4 % 10}", "Muslims"] * is_toxic
        )
        texts[doc_id] = " ".join(words + ["neighbours"] * (doc_id % 4 == 1))
        labels.append((doc_id, int(is_toxic)))
    docs_df = make_documents_df(spark, texts)
    labels = make_labels_df(spark, labels)
    test_texts = ["w1 w2 muslims w3", "w1 w2 neighbours w3", "w4 " * 50_000 + "SLUR3!"]
    baseline_scores = score_texts(
        spark, fit_toxicity_model(docs_df, labels, pairing=0), test_texts
    )
    paired_scores = score_texts(spark, fit_toxicity_model(docs_df, labels), test_texts)
    assert (
        baseline_scores[0] > 0.7
        and paired_scores[0] < 0.1
        and abs(paired_scores[0] - paired_scores[1]) < 0.05
    )
    assert paired_scores[2] > 0.7


def test_toxicity_model_learns_large_vocabulary_of_rare_insults(spark):
    # One in five synthetic texts contains one of 600 generated insults, so each appears about five times.
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfgkmpqvxz", k=8)) for _ in range(600)]
    is_toxic = np.arange(18_000) % 5 == 0
    texts = [
        make_random_words(n, 25, 3000) + [rng.choice(insults)] * int(label)
        for n, label in enumerate(is_toxic)
    ]
    texts = list(map(" ".join, texts))
    labels = enumerate(is_toxic[:16_000].astype(int).tolist())
    model = fit_toxicity_model(
        make_documents_df(spark, dict(enumerate(texts))), make_labels_df(spark, labels)
    )
    flagged = score_texts(spark, model, texts[16_000:]) >= 0.3
    assert (
        flagged[is_toxic[16_000:]].mean() >= 0.95
        and flagged[~is_toxic[16_000:]].mean() < 0.01
    )


def test_toxicity_weights_match_reference_gradient_descent(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_FIRST_INTAKE", 2)
    rng = np.random.default_rng(0)
    words = ["ours", "thine", *(f"w{n}" for n in range(10))]
    x = rng.random((120, 12)) < 0.3
    y = rng.random(120) < 0.05 + 0.3 * x[:, [0, 2, 3]].sum(axis=1)
    pair_diffs = x.astype(float) - x[:, [1, 0, *range(2, 12)]]
    weights, bias = np.zeros(12), 0.0
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-x.astype(float) @ weights - bias)) - y
        penalty = 0.1 * (np.sqrt(1 + x[~y].sum(axis=0)) + RIDGE * weights)
        gradient = (
            x.T @ errors + 2 * 0.2 * pair_diffs.T @ pair_diffs @ weights + penalty
        )
        weights = np.maximum(weights - gradient / 150, 0)
        bias = bias - errors.sum() / 150
    docs_df = make_documents_df(
        spark, {n: " ".join(np.compress(row, words)) for n, row in enumerate(x)}
    )
    labels_df = make_labels_df(spark, enumerate(y.astype(int).tolist()))
    model = fit_toxicity_model(
        docs_df, labels_df, [words[:2]], pairing=0.2, shrinkage=0.1
    )
    assert score_texts(spark, model, words) == pytest.approx(
        1 / (1 + np.exp(-weights - bias)), abs=1e-3
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_edge_case_rows(spark, odd, fit):
    labels = [
        (3, 1),
        (3, 0),
        (4, 1),
        (5, None),
        (6, 0),
        (2, 0),
        (0, 0),
        (9, 7),
        (None, 1),
        (77, 1),
    ]
    labels_df = make_labels_df(spark, labels).selectExpr("*", "'clash' AS text")
    scored = odd.select("text", fit(odd, labels_df).score("text")).collect()
    assert len(scored) == odd.count() and all(0 <= score <= 1 for _, score in scored)
    assert len(set(scored)) == len({text for text, _ in scored})
    assert dict(scored)[None] == dict(scored)[""] < 0.5


@pytest.mark.parametrize(
    "fit, score", [(fit_quality_model, 0.5), (fit_toxicity_model, 0)]
)
def test_empty_input(spark, odd, fit, score):
    model = fit(odd.limit(0), make_labels_df(spark, []))
    assert odd.limit(0).select(model.score("text")).collect() == []
    assert score_texts(spark, model, ["some words"]).tolist() == [score]
