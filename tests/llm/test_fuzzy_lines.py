import random
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa

from fourmill.llm.fuzzy_lines import LineSimilarity, remove_similar_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    counted_pairs,
    make_documents_df,
    cluster_by_jaccard,
    make_random_words,
    shingle_set,
)
from tests.support import assert_rows


def reference_fuzzy_line_dedup(texts):
    lines_by_doc = {
        doc_id: [] if text is None else text.split("\n")
        for doc_id, text in texts.items()
    }
    shingles = {
        (doc_id, line_no): shingle_set(line.strip().lower(), 5)
        for doc_id in lines_by_doc
        for line_no, line in enumerate(lines_by_doc[doc_id])
    }
    clusters = cluster_by_jaccard(shingles, Fraction(4, 5))
    for doc_id, lines in lines_by_doc.items():
        deduped = [
            line
            for line_no, line in enumerate(lines)
            if clusters[doc_id, line_no] == (doc_id, line_no)
        ]
        yield doc_id, "\n".join(deduped) if lines else None, len(lines), len(
            lines
        ) - len(deduped)


def test_keeps_first_occurrence_of_similar_lines(spark):
    notice = "All rights reserved by the publisher of this very fine page"
    texts = {
        2: f"{notice}!\n\nown words\nOwn words ",
        1: f"first\n{notice}\n",
        3: notice.upper(),
    }
    expected = [
        (1, f"first\n{notice}\n", 3, 0),
        (2, "\nown words", 4, 2),
        (3, "", 1, 1),
    ]
    assert_rows(remove_similar_lines(make_documents_df(spark, texts)), expected)


def test_deduplication_matches_all_pairs_reference(spark, crowded):
    rng = random.Random(0)
    words = make_random_words(0, 80)
    lines = [
        replace_words(make_random_words(n % 9, 20), *rng.sample(range(20), n % 4))
        for n in range(200)
    ]
    lines += [words[start : start + 30] for start in range(0, 50, 2)] + [
        ["hot", "line"]
    ] * 150
    lines += [make_random_words(1000 + n, 1 + n % 12) for n in range(75)]
    rng.shuffle(lines)
    texts = {
        doc_id: "\n".join(map(" ".join, lines[doc_id::50])) for doc_id in range(50)
    }
    assert_rows(
        remove_similar_lines(make_documents_df(spark, texts)),
        reference_fuzzy_line_dedup(texts),
    )


def test_lsh_bands_have_high_recall_at_threshold():
    similarity = LineSimilarity()
    lines = [" ".join(make_random_words(n, 30))[:104] for n in range(3000)]
    full_keys, prefix_keys = (
        similarity.band_keys(similarity.summarise(pa.array(texts))[1])
        for texts in (lines, [line[:85] for line in lines])
    )
    assert (full_keys == prefix_keys).any(axis=1).mean() > 0.997


def test_links_all_similar_pairs_sharing_a_band_when_sketch_is_disabled(spark):
    similarity = LineSimilarity(sketch_risk=0)
    lines = [
        "".join(random.Random(n).choices(ascii_lowercase, k=104)) for n in range(3000)
    ]
    full_keys, prefix_keys = (
        similarity.band_keys(similarity.summarise(pa.array(texts))[1])
        for texts in (lines, [line[:84] for line in lines])
    )
    docs_df = make_documents_df(
        spark, {n: f"{line}\n{line[:84]}" for n, line in enumerate(lines)}
    )
    result_df = remove_similar_lines(docs_df, similarity).select("doc_id", "n_removed")
    is_similar = [
        5 * len(shingle_set(line[:84], 5)) >= 4 * len(shingle_set(line, 5))
        for line in lines
    ]
    assert_rows(
        result_df,
        enumerate(((full_keys == prefix_keys).any(axis=1) & is_similar).tolist()),
    )
    assert result_df.where("n_removed = 1").count() > 0.997 * sum(is_similar)


def test_candidate_pair_count_is_bounded_for_templated_lines(spark):
    rng = random.Random(0)
    prefix = "This entry was posted in the general news section of our site by"
    names = ("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(16_000))
    lines = [f"{prefix} {first} {last}" for first, last in zip(names, names)]
    with counted_pairs() as pair_counts:
        result_df = remove_similar_lines(
            make_documents_df(spark, dict(enumerate([*lines, lines[7] + "s"])))
        )
    assert [row.doc_id for row in result_df.where("n_removed > 0").collect()] == [8000]
    assert sum(pair_counts) < 200 * len(lines)


def test_prefilter_keeps_all_similar_pairs_and_drops_unrelated_pairs():
    lines = [
        " ".join(replace_words(make_random_words(length, length), *range(edits)))
        for length in (2, 8, 20, 60, 2000)
        for edits in range(min(length, 12))
    ]
    similarity = LineSimilarity()
    shingles = [shingle_set(line.lower(), 5) for line in lines]
    pairs = list(combinations(range(len(lines)), 2))
    prefilter = similarity.screen(similarity.shingle_sets(pa.array(lines)))
    candidate_pairs = set(map(tuple, prefilter(np.array(pairs)).tolist()))
    jaccard = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    similar_pairs = {pair for pair in pairs if jaccard[pair] >= Fraction(4, 5)}
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert min(jaccard[pair] for pair in candidate_pairs) > 0.5


def test_edge_case_rows(odd):
    assert_rows(remove_similar_lines(odd), reference_fuzzy_line_dedup(EDGE_CASE_TEXTS))


def test_empty_input(odd):
    assert remove_similar_lines(odd.limit(0)).collect() == []
