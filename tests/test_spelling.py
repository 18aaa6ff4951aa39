"""Test spelling suggestions against a brute-force reference. The misspellings are synthetic."""

import random

from fourmill.operators.text.spelling import MAX_PATTERN_LENGTH, suggest_spellings
from fourmill.sources.tables import create_local_df
from tests.support import assert_rows

LETTERS = "abé𝒳"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def add_typos(rng, word):
    for _ in range(rng.randrange(4)):
        pos = rng.choice([0, len(word), rng.randrange(len(word) + 1)])
        word = word[:pos] + rng.choice(["", *LETTERS]) + word[pos + rng.randrange(2) :]
    return word or "a"


def test_suggestions_match_brute_force_for_short_and_long_unicode_words(spark):
    rng = random.Random(0)
    lengths = [1, 2, 3, 4, 5, 6, 9, 45, *range(28, 34)] * 2
    stems = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    counts = {
        add_typos(rng, stem): rng.randint(1, 6) for stem in stems for _ in range(9)
    }
    expected = []
    for word, count in counts.items():
        candidates = (other for other in counts if counts[other] > count)
        scored = (
            (distance(word, c), -counts[c], c)
            for c in candidates
            if abs(len(c) - len(word)) < 3
        )
        best = min(
            (x for x in scored if x[0] <= 2 and 2 * x[0] < len(word)),
            default=(None,) * 3,
        )
        expected.append((word, count, best[2], best[0]))
    long_word = "ab" * 1500
    expected += [(long_word, 2, None, None), (f"x{long_word[:-1]}", 1, long_word, 2)]
    words_df = create_local_df(
        spark, [row[:2] for row in expected], "word string, occurrences bigint"
    )
    assert_rows(suggest_spellings(words_df), expected)
    assert (
        len(
            {
                (len(word) > MAX_PATTERN_LENGTH, edit_distance)
                for word, *_, edit_distance in expected
            }
        )
        == 6
    )
