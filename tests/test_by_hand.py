"""Tests that check the plans against hand-computed results on tiny tables."""

from datetime import UTC, date, datetime, timedelta
from math import log, sqrt

import pytest

from fourmill.plans import files, flowers, links, matrices, titles
from tests.support import assert_rows, write_tables


def day(day_number):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=day_number - 1)


def make_ranked_rows(*group_keys, **counts):
    return [
        (*group_keys, rank, *entry)
        for rank, entry in enumerate(counts.items(), start=1)
    ]


MOVIES = [
    (1, "The Red Moon (1999)", "A|B"),
    (2, "Red red moon (2001)", "A"),
    (3, "Moon, Red", "B"),
    (4, "Star", "B"),
    (5, "Star!", None),
]
UNCHANGED_MOVIES = [MOVIES[0], MOVIES[1], MOVIES[4]]
LINKS = [
    ("a", "b", day(3), 1),
    ("a", "b", day(10), 2),
    ("a", "c", day(10), 2),
    ("b", "a", day(10), 1),
    ("b", "c", day(3), 2),
    ("c", "c", None, 1),
]
FLOWERS = [(1, 0.0, "a"), (2, 2.0, "a"), (3, 10.0, "b"), (4, 9.6, ""), (5, None, "b")]

TABLES = {
    "stop_words": [("the", "en")],
    "movies": MOVIES,
    "movie_changes": [
        (1, 4, "Sun", "A", False, day(5), 1),
        (2, 4, "Star", "C", False, day(4), 2),
        (3, 3, None, None, True, day(6), 2),
    ],
    "documents": [(1, "the red red", "en", "web"), (2, "moon", None, "web")],
    "links": [*LINKS, (None, "a", day(3), 1)],
    "flowers": [
        (flower_id, [x, 1.0, 1.0, 1.0], species) for flower_id, x, species in FLOWERS
    ],
    "matrix_rows": [(1, "m", [3.0, -4.0]), (2, "m", [0.0, 12.0]), (3, "m", [None])],
    "matrix_edits": [
        (1, 1, 1, 0.0, day(5), 1),
        (2, 1, 1, 9.0, day(4), 2),
        (3, 9, 1, 1, day(4), 2),
    ],
    "movie_lines": [
        (1, "m", "id,title,genres"),
        (2, "m", '7,"Up, Up",A|B'),
        (3, "m", "8,cut"),
    ],
    "link_lines": [(1, "l", "# note"), (2, "l", "01\t1 extra"), (3, "l", "lonely")],
    "flower_lines": [(1, "f", "Id,a,b,c,d,e"), (2, "f", "5,1,2, 3 ,4e0,")],
    "matrix_lines": [(1, "x", "nan"), (2, "x", ""), (3, "x", "+1 .5")],
}

STAR_SCORE = log(1 + 3.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 / 1.8))
SHARE_OF_B = 25 / (25 + 1 / 0.76 + 1 / 0.96)

EXPECTED = {
    files.load_movie_files: [("m", 7, "Up, Up", "A|B")],
    files.load_link_files: [("l", "01", "1")],
    files.load_flower_files: [("f", 5, 1.0, 2.0, 3.0, 4.0, None)],
    files.load_matrix_files: [("x", 3, 1, 1.0), ("x", 3, 2, 0.5)],
    files.audit_input_lines: [
        ("movie_lines", "m", 1, 1, 1, 3),
        ("link_lines", "l", 1, 1, 1, 3),
        ("flower_lines", "f", 1, 1, 0, None),
        ("matrix_lines", "x", 2, 0, 1, 1),
    ],
    titles.title_keywords: [
        *[(1, "red moon", 2), (2, "red red moon", 3), (3, "moon red", 2)],
        *[(4, "star", 1), (5, "star", 1)],
    ],
    titles.genre_keyword_counts: [
        *[("A", "red", 3, 2), ("A", "moon", 2, 2)],
        *[("B", "red", 2, 2), ("B", "moon", 2, 2), ("B", "star", 1, 1)],
    ],
    titles.top_keywords: [("A", "red moon"), ("B", "moon red star")],
    titles.stream_genre_keywords: make_ranked_rows("A", red=3, moon=2)
    + make_ranked_rows("B", moon=2, red=2, star=1),
    titles.document_top_keywords: [
        *make_ranked_rows("lang", "en", red=2),
        *make_ranked_rows("source", "web", red=2, moon=1),
    ],
    titles.genre_distinctive_keywords: [
        *[("A", 1, "red", 3, 0.6 * log(1.2)), ("A", 2, "moon", 2, 0.0)],
        *[("B", 1, "star", 1, 0.2 * log(2)), ("B", 2, "moon", 2, 0.0)],
        ("B", 3, "red", 2, 0.4 * log(0.8)),
    ],
    titles.genre_top_phrases: [
        *[("A", 1, "red moon", 2), ("A", 2, "red red", 1)],
        *[("B", 1, "moon red", 1), ("B", 2, "red moon", 1)],
    ],
    titles.decade_top_keywords: [
        *make_ranked_rows("A", 1990, moon=1, red=1),
        *make_ranked_rows("A", 2000, red=2, moon=1),
        *make_ranked_rows("B", 1990, moon=1, red=1),
    ],
    titles.keyword_pairs: [("moon", "red", 3, 3 * 5 / 9)],
    titles.keyword_index: [
        ("moon", "1 2 3", 3),
        ("red", "1 2 3", 3),
        ("star", "4 5", 2),
    ],
    titles.search_titles_job: [("Star", 1, 4, STAR_SCORE), ("Star", 2, 5, STAR_SCORE)],
    titles.genre_overlap: [("A", "A", 2, 1.0), ("A", "B", 1, 0.25), ("B", "B", 3, 1.0)],
    titles.genre_similarity: [("A", "B", 2, 10 / (sqrt(13) * 3))],
    titles.knn_genre_from_title: [(5, "B", 1, 1)],
    titles.merge_movie_changes: [
        *((*movie, None, None) for movie in UNCHANGED_MOVIES),
        (4, "Sun", "A", 1, day(5)),
    ],
    titles.movie_history_job: [
        *(
            (movie_id, 1, *values, None, None, None)
            for movie_id, *values in UNCHANGED_MOVIES
        ),
        (3, 1, "Moon, Red", "B", None, None, day(6)),
        (4, 1, "Star", "B", None, None, day(4)),
        (4, 2, "Star", "C", 2, day(4), day(5)),
        (4, 3, "Sun", "A", 1, day(5), None),
    ],
    titles.refresh_top_keywords: [
        *(
            make_ranked_rows(1, "A", red=3, moon=2, sun=1)
            + make_ranked_rows(1, "B", moon=2, red=2)
        ),
        *(
            make_ranked_rows(2, "A", red=3, moon=2, sun=1)
            + make_ranked_rows(2, "B", moon=1, red=1)
        ),
    ],
    titles.stream_trending_keywords: [
        *(make_ranked_rows(day(-2), star=1) + make_ranked_rows(day(5), sun=1)),
        *(
            row
            for day_number in range(-1, 5)
            for row in make_ranked_rows(day(day_number), star=1, sun=1)
        ),
    ],
    links.reversed_edges: [(dst, src, *rest) for src, dst, *rest in LINKS],
    links.inlink_chunks: [("a", 1, "b", 1), ("b", 1, "a a", 2), ("c", 1, "a b c", 3)],
    links.page_degrees: [
        ("a", 1, 3, 1, 2, 0),
        ("b", 2, 2, 1, 2, 0),
        ("c", 3, 1, 3, 1, 1),
    ],
    links.degree_distribution: [
        *[("in", 1, 2, 1.0), ("in", 3, 1, 1 / 3)],
        *[("out", 1, 1, 1.0), ("out", 2, 2, 2 / 3)],
    ],
    links.top_linked_pages: [(1, "c", 2, 2), (2, "a", 1, 1), (3, "b", 1, 2)],
    links.mutual_links: [("a", "b", 2, 1)],
    links.link_matrix_norms: [(3, 5, sqrt(8), sqrt(6))],
    links.recrawl_inlink_changes: [("a", 1, 0, 0), ("b", 0, 0, 1), ("c", 1, 1, 0)],
    links.page_triangles: [(page, 2, 1, 1.0) for page in "abc"],
    links.merge_link_deliveries: [
        ("b", "a", 2, day(3), day(10), 1, 2),
        *(
            (dst, src, 1, timestamp, timestamp, batch, batch)
            for src, dst, timestamp, batch in LINKS[2:]
        ),
    ],
    links.stream_inlink_counts: [
        ("a", 1, 1, day(10)),
        ("b", 2, 1, day(10)),
        ("c", 3, 3, day(10)),
    ],
    links.stream_daily_links: [
        (date(2025, 3, 3), 1, 1, 1),
        (date(2025, 3, 10), 3, 0, 3),
    ],
    flowers.feature_bounds: [
        (1, 0.0, 10.0, 4),
        *((feature_index, 1.0, 1.0, 4) for feature_index in (2, 3, 4)),
    ],
    flowers.scale_features: [
        (flower_id, x, 0.0, 0.0, 0.0, species, species is not None)
        for flower_id, x, species in [
            (1, 0.0, "a"),
            (2, 0.2, "a"),
            (3, 1.0, "b"),
            (4, 0.96, None),
        ]
    ],
    flowers.nearest_neighbours: [
        (4, 1, 3, "b", 0.04),
        (4, 2, 2, "a", 0.76),
        (4, 3, 1, "a", 0.96),
    ],
    flowers.knn_classify: [(4, "a", 2)],
    flowers.stream_classify_flowers: [(4, "a", 2)],
    flowers.neighbour_votes: [(4, "a", 2, True), (4, "b", 1, False)],
    flowers.knn_weighted_vote: [(4, "a", 1 - SHARE_OF_B), (4, "b", SHARE_OF_B)],
    flowers.radius_vote: [(4, "b", 1, 1)],
    flowers.knn_choose_k: [
        (1, 3, 2, True),
        *((k, 3, 0, False) for k in range(3, 26, 2)),
    ],
    flowers.knn_confusion: [("a", "b", 2, 1.0), ("b", "a", 1, 1.0)],
    flowers.knn_outlier_scores: [
        *[(1, 2.16 / 3, 1.0), (2, 1.76 / 3, 0.8)],
        *[(3, 1.84 / 3, 1.0), (4, 1.76 / 3, 0.96)],
    ],
    flowers.knn_fill_features: [(5, 1, (0 + 2 + 10 + 9.6) / 4)],
    matrices.frobenius_norm: [("m", 13.0)],
    matrices.stream_frobenius_norm: [("m", 2, 1, 4, 13.0)],
    matrices.row_norms: [
        (1, "m", 2, 25.0, 5.0, 25 / 169),
        (2, "m", 2, 144.0, 12.0, 144 / 169),
    ],
    matrices.matrix_norms: [("m", 2, 13.0, 12.0, 16.0, 12.0)],
    matrices.column_statistics: [
        ("m", 1, 2, 1, 0.0, 3.0, 1.5, 1.5, 3.0),
        ("m", 2, 2, 0, -4.0, 12.0, 4.0, 8.0, sqrt(160)),
    ],
    matrices.normalize_matrix: [
        *[(1, 1, "m", 3 / 13), (1, 2, "m", -4 / 13)],
        *[(2, 1, "m", 0.0), (2, 2, "m", 12 / 13)],
    ],
    matrices.merge_matrix_edits: [("m", 1, 13.0, sqrt(160), 3.0)],
}


@pytest.fixture(scope="module")
def tiny_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.mark.parametrize("plan", EXPECTED)
def test_plan_matches_expected_rows(spark, tiny_tables, plan):
    assert_rows(plan(spark, tiny_tables), EXPECTED[plan])


def test_cocitation_requires_two_common_sources(spark, tmp_path):
    link_rows = [
        (src, dst, None, 1)
        for src, dst in ["sa", "sb", "sc", "ta", "tb", "tb", "cc", "ca"]
    ]
    result_df = links.cocited_pages(spark, write_tables(tmp_path, links=link_rows))
    assert_rows(result_df, [("a", 1, "b", 2), ("b", 1, "a", 2)])


def test_gram_matrix_of_two_rows(spark, tmp_path):
    rows = [(1, "m", list(range(1, 51))), (2, "m", [2.0] * 50), (3, "m", [9.0])]
    expected = [("m", a, b, a * b + 4.0) for b in range(1, 51) for a in range(1, b + 1)]
    assert_rows(
        matrices.gram_matrix(spark, write_tables(tmp_path, matrix_rows=rows)), expected
    )
