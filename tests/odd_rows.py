"""Small tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan

_random = random.Random(7)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on Monday, 2025-03-03."""
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(hours=hours)


def to_archive_rows(**files: list[str]) -> list[tuple]:
    """Convert file contents to (line ID, file name, text) rows, in reverse order."""
    lines = [(f"{name}.txt", text) for name, texts in files.items() for text in texts]
    return [(3 * index, *line) for index, line in enumerate(lines)][::-1]


MOVIE_FILE = [
    "movieId,title,genres",
    "1,Night Train (1999),Action|Drama",
    '2,"Night of the Night, The (2001)",Drama',
    '3,"The Fall of "Iron Train": What, Now? (2015)",Action',
    "4,La Nuit et le Train (1962),Drama",
    "5,Iron-Man's Son 2 (2010),Action",
    "6,1984 (1984),Sci-Fi",
    "7,Don't Stop (2020),(no genres listed)",
    '8,"Baker\'s Night, A (1998)",Drama',
    "9,Gonna Fly (1977),Musical",
]
LINK_FILE = [
    "# Directed graph",
    "1 2",
    "1 3",
    "2 3",
    "10 3",
    "3 3",
    "1 2",
    "  4   2   extra",
]
FLOWER_FILE = [
    "Id,a,b,c,d,Species",
    "1,4.0,2.0,1.0,0.0,a",
    "2,5.0,2.0,1.0,0.0,b",
    "3,6.0,3.0,4.0,1.0,c",
    "4,7.0,4.0,7.0,2.0,c",
    "5,4.5,2.0,1.0,0.0,",
    "6,8.0,4.0,7.0,3.0,",
]
MATRIX_FILE = ["3 4", "", "-1.2e1"]

_WORDS = "red moon night train iron fall star dust sea wind fire stone".split()
_GENRES = [
    "Drama",
    "Action|Drama",
    "Comedy",
    "Drama|Drama",
    " Drama|",
    "(no genres listed)",
    None,
]

_TITLES = [
    (None, "Drama"),
    ("Red Moon", None),
    ("", ""),
    ("The of le (1999)", "Silent"),
    ("《Red》，Moon！ (2001)  ", "Drama||drama"),
    ("«Red» Moon„GONNA cannot gonnas (0007)", "Action|Action"),
    ("Red\u00a0Red\tMoon\u3000back\\slash — é e\u0301 (1999)\t", "Drama"),
    ("\U0001f3ac Ａ Moon (19999)", "\U0001f3ac|Ａ"),
    ("Line\nBreak (1980)\n", 'Quo"te'),
    (" ".join(_WORDS), "Epic"),
    (" ".join(_WORDS[1:]), None),
    *[("Red Moon (1990)", "Drama")] * 20,
    *(
        (
            f"{' '.join(_random.choices(_WORDS, k=3))} ({1985 + n})",
            _random.choice(_GENRES),
        )
        for n in range(40)
    ),
]

_LINKS = [
    (None, "1", timestamp_at(500), 1),
    ("1", None, None, 2),
    (None, None, None, 7),
    ("", "1", timestamp_at(1), 1),
    ("1", "", timestamp_at(140), 1),
    ("01", "1", None, 1),
    ("alone", "alone", timestamp_at(92), 2),
    ("late", "1", timestamp_at(91.999), 2),
    ("old", "2", timestamp_at(-500_000), 10),
    ("\U0001f3ac", "2", timestamp_at(24), 10),
    ("Ａ", "2", timestamp_at(23.999), 10),
    *[("10", "2", timestamp_at(30), 1)] * 1005,
    *(
        (
            str(_random.randrange(12)),
            str(_random.randrange(12)),
            timestamp_at(_random.randrange(3) * 70),
            n,
        )
        for n in (1, 2, 10) * 30
    ),
]

_FLOWERS = [
    (None, "a"),
    ([], None),
    ([1.0, 2.0, 3.0], "a"),
    ([1.0, 2.0, 3.0, 7.0, 5.0], None),
    ([nan, 2.0, 3.0, 7.0], "b"),
    ([100.0, None, inf, 7.0], None),
    ([None, None, 2.0, -inf], ""),
    ([None, None, None, None], "a"),
    ([40.0, -3.0, 2.0, 7.0], None),
    *(([1.0, 1.0, 1.0, 7.0], species) for species in ["a", "b", None, "NA", ""] * 12),
    *(
        ([float(_random.randrange(4)) for _ in range(3)] + [7.0], species)
        for species in ["a", "b", "B", "b ", None] * 16
    ),
]


def _make_wide_row(offset: float = 0.0) -> list[float]:
    return [0.0, 3.0] + [offset + round(_random.gauss(0, 1), 3) for _ in range(48)]


_MATRIX_ROWS = [
    ("ragged", [3.0, -4.0]),
    ("ragged", []),
    ("ragged", None),
    ("ragged", [1.0, nan, 2.0]),
    ("ragged", [-12.0] * 70),
    ("spoilt", [None, inf]),
    ("zeros", [0.0, 0.0]),
    ("hollow", []),
    ("Ragged", _make_wide_row()),
    *(("wide", _make_wide_row(1000)) for _ in range(12)),
    ("wide", [nan, *_make_wide_row(1000)[1:]]),
]

TABLES = {
    "stop_words": [
        ("the", "en"),
        ("of", "en"),
        ("not", "en"),
        ("le", "fr"),
        ("the", "fr"),
    ],
    "movies": [(3 * n - 9, title, genres) for n, (title, genres) in enumerate(_TITLES)],
    "documents": [
        (1, "Red moon.\nThe red, red sea!", "en", "en"),
        (2, "Red moon.\nThe red, red sea!", "en", None),
        (3, None, "fr", "web"),
        (4, " ".join(_WORDS * 50), None, ""),
    ],
    "movie_changes": [
        (1, 0, "Blue Moon", "Drama", False, timestamp_at(5), 1),
        (2, 0, None, None, True, timestamp_at(50), 1),
        (3, 3, "Twice Twice", "Epic|Epic", False, timestamp_at(24), 1),
        (4, 999, None, None, True, timestamp_at(1), 1),
        (5, 0, "Late Revival", "Drama", False, timestamp_at(20), 2),
        (3, 3, "Twice Twice", "Epic|Epic", False, timestamp_at(24), 1),
        (7, 3, "Same Moment", "Epic", False, timestamp_at(24), 2),
        (6, 18, None, None, True, timestamp_at(24), 2),
        (8, 999, "New Star", "New", False, timestamp_at(200), 10),
        (9, 24, None, "Drama", False, timestamp_at(167.999), 10),
    ],
    "links": _LINKS,
    "flowers": [(7 * n - 100, *flower) for n, flower in enumerate(_FLOWERS)],
    "matrix_rows": [(n, *row) for n, row in enumerate(_MATRIX_ROWS)],
    "matrix_edits": [
        (1, 0, 1, 9.0, timestamp_at(10), 1),
        (2, 0, 1, 5.0, timestamp_at(5), 2),
        (3, 0, 2, -4.0, timestamp_at(5), 1),
        (4, 0, 2, nan, timestamp_at(99), 2),
        (5, 0, 3, 1.0, timestamp_at(5), 1),
        (6, 0, 0, 1.0, timestamp_at(5), 1),
        (7, 2, 1, 1.0, timestamp_at(5), 1),
        (8, 777, 1, 1.0, timestamp_at(5), 2),
        (9, 3, 2, 6.0, timestamp_at(5), 1),
        (9, 3, 2, 6.0, timestamp_at(5), 1),
        (10, 3, 2, 8.0, timestamp_at(5), 2),
        (11, 5, 1, None, timestamp_at(5), 2),
    ],
    "movie_lines": to_archive_rows(
        clean=MOVIE_FILE,
        dirty=[
            "",
            " 1,Indented,Drama",
            "12",
            "12,Cut",
            "7x,,",
            '1,",A:',
            '1,"""Red"" Moon",a\tb',
        ]
        + [
            "1234567890123456789,Red,Moon,Drama",
            "٣,Red,Drama",
            "2,Red\u2028Moon,\\|\\",
        ],
    ),
    "link_lines": to_archive_rows(
        clean=LINK_FILE,
        dirty=[
            "",
            "\u00a0",
            "#Nodes: 5",
            " # 1 2",
            "7",
            "01\u00a0\t3",
            '"a\\ #b',
            "1\u20282",
        ],
    ),
    "flower_lines": to_archive_rows(
        clean=FLOWER_FILE,
        dirty=["", "Id", "Idx,1,1,1,1,a", "7,1,1,1,1", "7x,1,1,1,1,a", "8,nan,1,1,1,a"]
        + ["8,1e999,1,1,1,a", "8,1d,1,1,1,a", "9, +.5 ,2.,1E0,1,NA,more", "5,7,4,7,2,"]
        + ["2,5.0,2.0,1.0,0.0,B", "2,5.0,2.0,1.0,0.0,b"] * 9,
    ),
    "matrix_lines": to_archive_rows(
        clean=MATRIX_FILE,
        dirty=[
            "1 nan",
            "1,5",
            "1.2.3",
            "0x10",
            "1f",
            "1e999",
            "9" * 400,
            "\u00a0+1\t.5 2. 1E-2 ",
        ]
        + ["3 4", ".", "1e-999 0", "Infinity"],
    ),
}
