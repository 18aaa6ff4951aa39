"""Tests for the secret scanner. All credentials are fake, generated from random hex digits."""

import math
import random
import subprocess
import sys
from collections import Counter
from itertools import pairwise, product
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from fourmill.llm.dictionary import Dictionary, find_common_words
from fourmill.llm.secrets import find_candidates, fit_secret_scanner
from fourmill.sources.tables import create_local_df
from tests.llm.support import make_documents_df
from tests.support import assert_rows

WORDS = "river stone cloud green house table light water".split()
SCHEMA = "doc_id bigint, text string, path string"


def made_up(number):
    """Build a synthetic document row that contains a secret when ``number % 4 == 0``.

    The other three cases are negatives that differ only in variable name, value or path.
    """
    rng = random.Random(number)
    key = "".join(rng.choices("0123456789abcdef", k=30))
    name, value, path = [
        ("token", key, "deploy/config"),
        ("commit", key, "deploy/config"),
        ("token", "".join(rng.choices(WORDS, k=6)), "deploy/config"),
        ("token", key, "tests/fixtures"),
    ][number % 4]
    return number, f'{rng.choice(WORDS)} {name} = "{value}" {rng.choice(WORDS)}', path


@pytest.fixture(scope="module")
def findings(spark):
    candidates_df = find_candidates(
        create_local_df(spark, map(made_up, range(240)), SCHEMA)
    )
    return candidates_df.withColumn("is_secret", col("doc_id") % 4 == 0)


@pytest.fixture(scope="module")
def scanner(findings):
    null_features_df = findings.limit(2).withColumns(
        dict.fromkeys(["value", "path", "before"], lit(None))
    )
    unlabeled_df = findings.withColumn("is_secret", lit(None))
    return fit_secret_scanner(
        findings.union(null_features_df).union(unlabeled_df), Dictionary(WORDS)
    )


def test_candidates_are_assigned_values_and_long_tokens(spark):
    text = "é pw: 'abc!12' x=short 0123456789abcdef, 0123456789abcde"
    candidates_df = find_candidates(create_local_df(spark, [(1, text, None)], SCHEMA))
    assert_rows(
        candidates_df.select("start", "value"),
        [(7, "abc!12"), (23, "0123456789abcdef")],
    )


def test_scanner_generalizes_to_unseen_assignment_formats(spark, scanner):
    templates = [
        "{} =\t{}",
        "{}:      '{}'",
        "{}:\n  {}",
        "run --{} {} now",
        "-{}\t{}",
        "{} => {}",
    ]
    texts, expected = [], []
    for doc_id, (template, name, length) in enumerate(
        product(templates, ["token", "commit"], [12, 30])
    ):
        value = "".join(random.Random(doc_id).choices("0123456789abcdef", k=length))
        texts.append((doc_id, template.format(name, value), "deploy/config"))
        expected.append((doc_id, texts[-1][1].index(value), length, name == "token"))
    result_df = scanner.scan(create_local_df(spark, texts, SCHEMA)).drop("score")
    assert_rows(result_df.drop("is_secret"), [row[:3] for row in expected])
    assert_rows(
        result_df.where("length = 30"), [row for row in expected if row[2] == 30]
    )


def test_dictionary_uses_corpus_wide_word_counts(spark):
    texts = {
        1: "Stone stone, of overlongword " * 9,
        2: "mountain river",
        3: None,
        4: "MOUNTAIN",
    }
    docs_df = make_documents_df(
        spark, texts | {5: "Река—«река» " + "12beef34 qwertzuiopasdfgh " * 5}
    )
    assert sorted(find_common_words(docs_df)) == [
        "mountain",
        "overlongword",
        "stone",
        "река",
    ]
    assert sorted(find_common_words(docs_df, min_share=0.25)) == [
        "overlongword",
        "stone",
    ]
    [(length, *_, coverage)] = Dictionary.of_corpus(docs_df).shapes(
        ["xStone9stone0123"]
    )
    assert (length, coverage) == (16, 10 / 16)


def test_dictionary_grows_with_vocabulary(spark):
    words = ["".join(letters) for letters in product(ascii_lowercase[:15], repeat=4)]
    docs_df = make_documents_df(
        spark, {doc_id: " ".join(words[doc_id % 4 :: 4]) for doc_id in range(8)}
    )
    assert sorted(find_common_words(docs_df)) == words


def test_pickled_dictionary_works_without_package_installed():
    script = "import pickle, sys; sys.modules['fourmill'] = None; "
    script += "assert pickle.load(sys.stdin.buffer).shapes(['river'])[0, -1] == 1"
    serialized = cloudpickle.dumps(Dictionary(WORDS))
    subprocess.run([sys.executable, "-c", script], input=serialized, check=True)


def reference_shape_features(value, words):
    length, lower = max(len(value), 1), value.lower()
    char_classes = [(c.islower(), c.isupper(), c.isdigit()) for c in value]
    bigram_counts = Counter(bigram for word in words for bigram in pairwise(word))
    spans = [
        (n, n + len(w))
        for w in words
        for n in range(len(value))
        if lower.startswith(w, n)
    ]
    totals = [
        sum(n * math.log2(length / n) for n in Counter(value).values()),
        *(
            sum(flags[class_index] for flags in char_classes)
            for class_index in range(3)
        ),
        sum(a != b for a, b in pairwise(char_classes)),
        sum(
            math.log2((bigram_counts.total() + 2) / (bigram_counts[bigram] + 1))
            for bigram in pairwise(lower)
        ),
        len({position for span in spans for position in range(*span)}),
    ]
    return [len(value), *(total / length for total in totals)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    values=st.lists(st.text("abяABЯ1_😀", max_size=30), max_size=5),
    words=st.sets(st.text("abя", min_size=1, max_size=20), max_size=8),
)
def test_shape_features_match_reference(values, words):
    values = [*values, *words]
    for value, features in zip(values, Dictionary(words).shapes(values), strict=True):
        assert features == pytest.approx(reference_shape_features(value, words))


def test_context_shape_and_path_each_reject_false_positives(spark, scanner):
    held_out_df = create_local_df(spark, map(made_up, range(1000, 1100)), SCHEMA)
    predictions_df = scanner.scan(held_out_df).select("doc_id", "is_secret")
    assert_rows(
        predictions_df, [(doc_id, doc_id % 4 == 0) for doc_id in range(1000, 1100)]
    )


def test_edge_case_rows(spark, odd, scanner):
    result_df = scanner.scan(odd, path="source")
    assert_rows(result_df.drop("score"), [(8, 0, 400_000, False)])
    _, text, path = made_up(0)
    long_doc_result_df = scanner.scan(
        create_local_df(spark, [(1, "word " * 100_000 + text, path)] * 2, SCHEMA)
    )
    assert [row.is_secret for row in long_doc_result_df.collect()] == [True]


def test_empty_input(odd, findings, scanner):
    assert scanner.scan(odd.limit(0)).collect() == []
    untrained_scanner = fit_secret_scanner(
        findings.limit(0), Dictionary.of_corpus(odd.limit(0))
    )
    assert [row.is_secret for row in untrained_scanner.scan(odd).collect()] == [True]
