import random
from collections import defaultdict
from itertools import combinations
from unittest import mock

import pytest

from fourmill.llm import prefixes
from fourmill.llm.near_duplicates import WordSimilarity
from fourmill.sources.tables import create_local_df
from tests.llm.support import make_template_variants
from tests.support import rows


def find_candidate_pairs(spark, texts, similarity):
    """Return ID pairs of texts that share a prefix key flagged as early for at least one."""
    df = create_local_df(
        spark, enumerate(map(" ".join, texts)), "id bigint, text string"
    )
    buckets = defaultdict(list)
    for band, doc_id, _, early in rows(prefixes.build_prefix_keys(df, similarity)):
        buckets[band].append((doc_id, early))
    pairs = (
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    )
    return {(a, b) for (a, a_early), (b, b_early) in pairs if a_early or b_early}


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_short_and_long_prefix_keys_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    blocks = [[f"b{n}w{m}" for m in range(1 + n % 3)] for n in range(16)]
    texts = [sum(rng.sample(blocks, rng.randint(1, 7)), []) for _ in range(400)]
    texts = [words + [f"own{n}"] * (n % 2) for n, words in enumerate(texts)]
    word_set_pairs = combinations(enumerate(map(set, texts)), 2)
    similar_pairs = {
        (a, b)
        for (a, x), (b, y) in word_set_pairs
        if len(x & y) >= threshold * len(x | y)
    }
    short_key_pairs = find_candidate_pairs(
        spark, texts, WordSimilarity(threshold, width=1, longest_key=1)
    )
    with mock.patch.multiple(
        prefixes, PAIRS_PER_KEY=0, PAIRS_PER_SHINGLE=0, PAIRS_PER_SEAT=0
    ):
        long_key_pairs = find_candidate_pairs(
            spark, texts, WordSimilarity(threshold, width=1, longest_key=4)
        )
    assert set() < similar_pairs <= long_key_pairs < short_key_pairs


def test_longer_keys_reduce_candidate_pairs_for_template_variants(spark):
    texts = make_template_variants(4800)
    assert len(
        find_candidate_pairs(spark, texts, WordSimilarity(longest_key=1))
    ) > 40 * len(texts)
    assert len(find_candidate_pairs(spark, texts, WordSimilarity())) < len(texts) / 10
