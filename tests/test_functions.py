"""Tests for column expressions."""

import math
import random
from functools import partial

import pytest
from pyspark.sql.functions import col

from fourmill.functions import fields, literals, numeric, text
from fourmill.sources.tables import create_local_df


def evaluate(spark, function, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


def assert_maps(spark, function, cases, data_type="string"):
    assert evaluate(spark, function, cases, data_type) == list(cases.values())


def test_words(spark):
    cases = {
        "Sky-Vem's 2nd (1999)": ["skyvems", "nd"],
        "《Red》，Moon！": ["redmoon"],
        "«Red» Moon„x": ["«", "red", "»", "moon", "„", "x"],
        "CANNOT wan-na": ["can", "not", "wan", "na"],
        "«gonna» gonnas": ["«", "gon", "na", "»", "gonnas"],
        "a\\b — É\u00a0z\u2028y\u200by": ["a\\b", "—", "é", "z", "y\u200by"],
        "ΟΔΟΣ İ": ["οδος", "i\u0307"],
        "!\"#$%&'()*+,-./09:;<=>?@[]^_`{|}~": [],
        None: None,
    }
    assert_maps(spark, text.words, cases)


def test_text_functions_are_composable(spark):
    def tokenize_title(title):
        return text.lowercase_tokens(text.tokenize(text.strip_noise(title)))

    assert_maps(
        spark,
        tokenize_title,
        {"Don't Gonna THE Sea": ["dont", "gon", "na", "the", "sea"]},
    )


def test_stop_words_match_exactly_including_special_characters(spark):
    stop_words = ["the", "été", "don't", "\\", "${spark.app.name}", "') OR true --", ""]
    tokens = [["sea", *stop_words, "The", "sea"]]
    filtered_tokens = text.remove_stopwords("x", stop_words)
    assert evaluate(spark, lambda _: filtered_tokens, tokens, "array<string>") == [
        ["sea", "The", "sea"]
    ]


def test_release_year(spark):
    cases = {
        "A (1999)  ": 1999,
        "(0007)": 7,
        "A (1999)\n": None,
        "(1999) A": None,
        "(199)": None,
    }
    assert_maps(spark, text.release_year, cases)


def test_split_fields(spark):
    assert_maps(spark, fields.split_fields, {" a\u00a0\tb ": ["a", "b"], "": []})
    assert_maps(
        spark, lambda x: fields.split_fields(x, "|"), {"a|| b|": ["a", "", " b", ""]}
    )


def test_unquote(spark):
    cases = {
        '"a ""b"""': 'a "b"',
        '"': '"',
        '""': "",
        'a""b': 'a""b',
        '"a"""b"': 'a""b',
    }
    assert_maps(spark, fields.unquote, cases)


def test_parse_id(spark):
    cases = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["1" * 19, " 1", "+1", "1\u0085"]
    )
    assert_maps(spark, fields.parse_id, cases)


@pytest.mark.parametrize("digits", [0, 4, 11])
def test_rounding_matches_printf(spark, digits):
    rng = random.Random(digits)
    midpoints = [(n + 0.5) / 10**digits for n in range(-500, 10_000)]
    values = [
        *midpoints,
        *(
            math.nextafter(x, direction)
            for x in midpoints[::5]
            for direction in (-math.inf, math.inf)
        ),
        *(rng.uniform(-1, 1) * 10 ** rng.randint(-8, 18) for _ in range(5000)),
        *(0.0, 0.03125, 5e-324, 1e308, math.inf),
    ]
    rounded = evaluate(
        spark, lambda _: numeric.round_fixed("x", digits), values, "double"
    )
    assert rounded == [float(f"{value:.{digits}f}") for value in values]


def test_rounding_rejects_unsupported_precision(spark):
    with pytest.raises(ValueError, match="digits"):
        numeric.round_fixed("x", 12)


def test_all_finite(spark):
    arrays = [
        [1.0, -2.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [0.0, -math.inf],
        [None, math.inf],
    ]
    assert (
        evaluate(spark, numeric.all_finite, arrays, "array<double>")
        == [True] * 2 + [False] * 5
    )
    is_finite_pair = evaluate(
        spark, lambda x: numeric.all_finite(x, 2), arrays, "array<double>"
    )
    assert is_finite_pair == [True] + [False] * 6


def test_distance_sums_squares_in_order(spark):
    origin = literals.double_array([0.0] * 5)
    points = [[1e8, 1.0, 1.0, 1.0, 1.0], [1.0, 1.0, 1.0, 1.0, 1e8]]
    distances = evaluate(
        spark, partial(numeric.euclidean_distance, origin), points, "array<double>"
    )
    assert distances == [1e8, math.sqrt(1e16 + 4)]
