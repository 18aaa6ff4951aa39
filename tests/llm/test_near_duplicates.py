import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest

from fourmill.llm import linking
from fourmill.llm.near_duplicates import group_near_duplicates
from fourmill.llm.set_sketch import JointEstimate, sketch
from fourmill.llm.tokens import Ragged, mix64
from fourmill.operators.skew import compact
from fourmill.settings import configured
from fourmill.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    counted_pairs,
    make_documents_df,
    make_template_variants,
    cluster_by_jaccard,
    make_random_words,
    shingle_set,
)
from tests.support import assert_rows


def reference_near_duplicates(texts):
    shingles = {
        doc_id: shingle_set((texts[doc_id] or "").encode().lower().split(), 5)
        for doc_id in texts
    }
    groups = cluster_by_jaccard(shingles, Fraction(3, 4))
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in groups.items()
    ]


def assign_doc_ids(texts):
    ids = random.Random(0).sample(range(10_000), len(texts))
    return {doc_id: " ".join(words) for doc_id, words in zip(ids, texts)}


def build_sketches(*spans, size=1024):
    elements = [mix64(np.arange(*span, dtype=np.uint64)) for span in spans]
    return sketch(Ragged.of(np.concatenate(elements), list(map(len, elements))), size)


def test_union_sketch_equals_elementwise_max():
    left, right, union, empty = build_sketches(
        (0, 70_000), (60_000, 150_000), (0, 150_000), (0, 0)
    )
    assert (np.maximum(left, right) == union).all() and union.all() and not empty.any()


@pytest.mark.parametrize(
    "other, jaccard", [((0, 100), 1), ((0, 400), 0.25), ((20, 120), 2 / 3)]
)
def test_joint_estimate_approximates_jaccard(other, jaccard):
    sketches = build_sketches((0, 100), other)
    estimate = JointEstimate(
        sketches[:1], sketches[1:], np.array([[100, other[1] - other[0]]])
    )
    assert estimate.most_likely()[0] == pytest.approx(jaccard, abs=0.04)


@pytest.mark.parametrize("visitors", [200, 1], ids=["on bands", "on rare shingles"])
def test_groups_match_all_pairs_reference(spark, crowded, visitors):
    rng = random.Random(1)
    base = make_random_words(1, 120)
    long_text = make_random_words(2, 400)
    passage = make_random_words(3, 60)
    variants = [
        replace_words(base, *rng.sample(range(120), n % 6), mark=f"f{n}")
        for n in range(90)
    ]
    recurring_edits = [
        replace_words(make_random_words(4, 60), *rng.sample(range(0, 60, 6), 4))
        for _ in range(60)
    ]
    sliding_windows = [long_text[start : start + 100] for start in range(0, 300, 12)]
    shared_passage_texts = [
        passage + make_random_words(100 + n, n % 30) for n in range(60)
    ]
    at_threshold = [
        make_random_words(5, 104),
        make_random_words(5, 79),
        make_random_words(6, 104),
        make_random_words(6, 78),
    ]
    texts = assign_doc_ids(
        variants
        + recurring_edits
        + sliding_windows
        + shared_passage_texts
        + at_threshold
        + [base] * 80
    )
    with (
        configured(spark, {linking.PROBES_PER_BUCKET.key: visitors}),
        mock.patch.object(linking, "_pays", return_value=True),
    ):
        assert_rows(
            group_near_duplicates(make_documents_df(spark, texts)),
            reference_near_duplicates(texts),
        )


def test_template_variants_are_grouped_with_few_comparisons(spark):
    texts = assign_doc_ids(make_template_variants(1200))
    with counted_pairs() as pair_counts:
        assert_rows(
            group_near_duplicates(make_documents_df(spark, texts)),
            reference_near_duplicates(texts),
        )
    assert sum(pair_counts) < 5 * 1200


def test_pruning_keeps_pairs_between_resolved_and_unresolved_texts(spark):
    buckets = {10: [1, 2, 3], 20: [1, 2, 3, 7], 30: [7, 8, 1]}
    probes = {(10, 2), (10, 3), (20, 2), (20, 3), (30, 1)}
    members = [
        (bucket, doc_id, 9, doc_id, (bucket, doc_id) in probes)
        for bucket, ids in buckets.items()
        for doc_id in ids
    ]
    schema = "meeting long, id long, size long, component long, visitor boolean"
    resolved = compact(
        create_local_df(
            spark, [(doc_id, 9) for doc_id in (1, 2, 3)], "id long, size long"
        )
    )
    expected = [
        (*member[:4], member[:2] in {(20, 7), (30, 1)})
        for member in members
        if member[0] != 10
    ]
    assert_rows(
        linking._prune_resolved_pairs(
            create_local_df(spark, members, schema), resolved
        ),
        expected,
    )


def test_large_cluster_and_shared_passage_scale_linearly(spark, crowded):
    base = make_random_words(1, 200)
    passage = make_random_words(2, 100)
    variants = [replace_words(base, n % 200, mark=f"f{n}") for n in range(600)]
    shared_passage_texts = [
        passage + make_random_words(100 + n, 20 + n % 30) for n in range(600)
    ]
    with mock.patch.object(linking, "release"):
        with mock.patch.object(linking, "_link", wraps=linking._link) as link_spy:
            result_df = group_near_duplicates(
                make_documents_df(
                    spark, assign_doc_ids(variants + shared_passage_texts)
                )
            )
    assert result_df.where("kept").count() == 601
    assert sum(call.args[0].frame.count() for call in link_spy.call_args_list) < 1300
    assert (
        sum(
            call.args[0].frame.where("visitor").count()
            for call in link_spy.call_args_list
        )
        < 20
    )


def test_edge_case_rows(odd):
    assert_rows(group_near_duplicates(odd), reference_near_duplicates(EDGE_CASE_TEXTS))


def test_empty_input(odd):
    assert group_near_duplicates(odd.limit(0)).collect() == []
