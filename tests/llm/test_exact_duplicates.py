from unittest import mock

from fourmill.llm import exact_duplicates
from fourmill.llm.exact_duplicates import group_exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_rows


def reference_exact_duplicates(texts):
    for doc_id, text in texts.items():
        group = [
            other_id for other_id in texts if (texts[other_id] or "") == (text or "")
        ]
        yield doc_id, max(group), len(group), doc_id == max(group)


def test_distinguishes_texts_at_each_stage_with_skewed_data(spark, crowded):
    prefix = "s" * 300
    texts = [
        "a",
        "bb",
        "cc",
        "é",
        "cc ",
        "CC",
        prefix + "1",
        prefix + "2",
        prefix + "1",
    ]
    texts = dict(enumerate(texts + ["hot"] * 200))
    assert_rows(
        group_exact_duplicates(make_documents_df(spark, texts)),
        reference_exact_duplicates(texts),
    )


def test_hashes_full_text_only_for_candidate_duplicates(spark):
    texts = {1: "lone length", 2: "abcd", 3: "wxyz", 4: "same1", 5: "same2"}
    compact_spy = mock.Mock(wraps=exact_duplicates.compact)
    with mock.patch.multiple(
        exact_duplicates, compact=compact_spy, release=mock.DEFAULT
    ):
        group_exact_duplicates(make_documents_df(spark, texts), prefix_chars=4)
    digests_df = next(
        c.args[0] for c in compact_spy.call_args_list if "digest" in c.args[0].columns
    )
    assert_rows(digests_df.select("doc_id"), [(4,), (5,)])


def test_saturated_prefilter_does_not_affect_results(spark):
    texts = {doc_id: str(doc_id % 400) for doc_id in range(700)}
    with mock.patch.object(exact_duplicates, "_SIEVE_WORDS", 1):
        assert_rows(
            group_exact_duplicates(make_documents_df(spark, texts)),
            reference_exact_duplicates(texts),
        )


def test_edge_case_rows(odd):
    assert_rows(
        group_exact_duplicates(odd), reference_exact_duplicates(EDGE_CASE_TEXTS)
    )


def test_empty_input(odd):
    assert group_exact_duplicates(odd.limit(0)).collect() == []
