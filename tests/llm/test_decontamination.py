import random
import re
from itertools import combinations

import pytest

from fourmill.llm.decontamination import Overlap, find_overlaps, flag_contaminated
from fourmill.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_documents_df,
    make_random_words,
)
from tests.support import assert_rows


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def is_contaminated(text, item, overlap):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    width = min(len(item_words), overlap.window)
    max_substitutions = overlap.substitutions * width // overlap.window
    return width > 0 and any(
        sum(a != b for a, b in zip(doc_words[i : i + width], item_words[j:]))
        <= max_substitutions
        for i in range(len(doc_words) - width + 1)
        for j in range(len(item_words) - width + 1)
    )


@pytest.mark.parametrize(
    "overlap", [Overlap(20, 3), Overlap(8, 0), *map(Overlap().for_length, range(1, 14))]
)
def test_masks_tolerate_substitutions_at_any_position(overlap):
    shifted_masks = [
        {start + offset for offset in mask}
        for mask in overlap.masks
        for start in range(overlap.window - mask[-1])
    ]
    for substituted in combinations(range(overlap.window), overlap.substitutions):
        assert any(positions.isdisjoint(substituted) for positions in shifted_masks)


def test_finds_overlaps_despite_case_punctuation_and_substitutions(spark):
    item = make_random_words(0, 40)
    short_item = make_random_words(1, 9)
    texts = {
        1: " ".join(make_random_words(2, 30) + item + make_random_words(3, 30)),
        2: ",\n".join(replace_words(item, 5, 12, 19, 26, 33)).upper(),
        3: " ".join(replace_words(item, *range(0, 40, 4))),
        4: " ".join(item[10:22]),
        5: " ".join(["before", *short_item]),
        6: " ".join(replace_words(short_item, 8)),
    }
    items_df = make_benchmark_df(
        spark, [(7, " ".join(item)), (8, " ".join(short_item)), (9, "before")]
    )
    expected = [(1, 7, 30, 40, 0), (2, 7, 0, 40, 5), (5, 8, 1, 9, 0)]
    expected += [(5, 9, 0, 1, 0), (6, 8, 0, 9, 1)]
    assert_rows(find_overlaps(make_documents_df(spark, texts), items_df), expected)


def test_flags_match_brute_force_reference(spark, crowded):
    rng, overlap = random.Random(0), Overlap()
    items = [make_random_words(n, 6 + 2 * n, vocabulary=4) for n in range(10)]
    items += [make_random_words(50 + n, n, vocabulary=4) for n in (1, 2, 3, 4, 5, 7)]
    texts = {}
    for i in range(90):
        excerpt = replace_words(
            items[min(i % 15, 9)][i % 4 :], *rng.sample(range(24), i % 7)
        )
        texts[i] = " ".join(
            make_random_words(100 + i, i % 9, 4)
            + excerpt
            + make_random_words(200 + i, i % 5, 4)
        )
    items = list(enumerate(map(" ".join, items)))
    expected = []
    for i, text in texts.items():
        lengths = [
            len(item.split())
            for _, item in items
            if is_contaminated(text, item, overlap)
        ]
        expected.append((i, max(lengths, default=0) >= 5, len(lengths)))
    flags_df = flag_contaminated(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert 20 < sum(contaminated for _, contaminated, _ in expected) < 80
    assert_rows(flags_df.drop("longest_overlap"), expected)


def test_detects_short_items_and_scripts_without_spaces(spark):
    seven_words = make_random_words(4, 7)
    twelve_words = make_random_words(5, 12)
    han_text = "".join(chr(0x4E00 + 37 * n) for n in range(66))
    texts = {
        1: " ".join(make_random_words(6, 20) + seven_words),
        2: " ".join(replace_words(twelve_words, 6) + make_random_words(7, 20)),
        3: han_text,
        4: f"前言abc{han_text[:30]}错{han_text[31:]}。",
        5: " ".join(replace_words(twelve_words, 3, 8)),
        6: "Yes, indeed",
    }
    items_df = make_benchmark_df(
        spark,
        enumerate([" ".join(seven_words), " ".join(twelve_words), han_text, "yes"]),
    )
    expected = [(1, True, 1, 7), (2, True, 1, 12), (3, True, 1, 66), (4, True, 1, 66)]
    expected += [(5, False, 0, 0), (6, False, 1, 1)]
    assert_rows(flag_contaminated(make_documents_df(spark, texts), items_df), expected)


def test_edge_case_rows(spark, odd):
    duplicate = EDGE_CASE_TEXTS[3]
    suffix = " ".join(EDGE_CASE_TEXTS[6].split()[-20:])
    items_df = make_benchmark_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, duplicate),
            (3, duplicate),
            (4, duplicate),
            (None, suffix),
        ],
    )
    longest = {
        doc_id: 60 * (text == duplicate) + 20 * (doc_id in (6, 7))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    expected = [
        (doc_id, n_words > 0, int(n_words > 0), n_words)
        for doc_id, n_words in longest.items()
    ]
    assert_rows(
        flag_contaminated(odd, items_df.selectExpr("*", "1 AS doc_id", "2 AS item")),
        expected,
    )


def test_empty_input(spark, odd):
    assert (
        flag_contaminated(
            odd.limit(0), make_benchmark_df(spark, [(1, EDGE_CASE_TEXTS[3])])
        ).collect()
        == []
    )
    expected = [(doc_id, False, 0, 0) for doc_id in EDGE_CASE_TEXTS]
    assert_rows(flag_contaminated(odd, make_benchmark_df(spark, [])), expected)
