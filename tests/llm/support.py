"""Synthetic documents and brute-force reference implementations shared across tests."""

import random
import re
from collections.abc import Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from fractions import Fraction
from itertools import combinations
from unittest import mock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fourmill.llm import linking
from fourmill.llm.corpus import WORD
from fourmill.operators.skew import Measured
from fourmill.sources.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id size count score label length prefix digest word bit bits bucket key ticket weight budget "
    "target copies taken component kept keep_id starts lengths removed start words seeds path "
    "number band bands own row first value _stratum _rows _place _digest copy_no"
).split()


def make_random_words(seed: int, length: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def make_template_variants(count, vocabulary=200):
    """Generate variants of a 120-word template that differ only at six fixed positions."""
    rng = random.Random(2)
    template = list(enumerate(make_random_words(7, 120)))
    return [
        [
            f"s{rng.randrange(vocabulary)}" if pos % 20 == 9 else word
            for pos, word in template
        ]
        for _ in range(count)
    ]


def replace_words(words: list[str], *positions: int, mark: str = "x") -> list[str]:
    """Return a copy of ``words`` with marker tokens substituted at the given positions."""
    return [
        f"{mark}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with multiple partitions."""
    return create_local_df(
        spark, texts.items(), "doc_id bigint, text string"
    ).repartition(3, "doc_id")


_LONG_TEXT = " ".join(make_random_words(1, 120_000))
_DUPLICATE_TEXT = " ".join(make_random_words(2, 60))

# Expected text per ID after deduplicating the output of ``make_edge_case_documents_df``.
EDGE_CASE_TEXTS = {
    -(2**63): _DUPLICATE_TEXT,
    -1: None,
    0: "",
    1: " \t\r\n\x0b\x0c ",
    2: None,
    3: _DUPLICATE_TEXT,
    4: "Two words",
    5: "two WORDS",
    6: _LONG_TEXT,
    7: f"{_LONG_TEXT} and more",
    8: "z" * 400_000,
    9: "naïve CAFÉ 東京 🙂 nul\0here\n\nsecond line\n",
    10: "the greater of two texts",
    2**63 - 1: _DUPLICATE_TEXT,
}


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` plus duplicate rows and IDs, null IDs and conflicting columns."""
    extra_rows = [
        (3, _DUPLICATE_TEXT),
        (2, None),
        (10, "a lesser text"),
        (None, _DUPLICATE_TEXT),
        (None, None),
    ]
    rows = [
        (
            doc_id,
            text,
            {3: "xx", 4: "xx"}.get(doc_id),
            {3: "web", 6: "web"}.get(doc_id),
            None,
        )
        for doc_id, text in [*EDGE_CASE_TEXTS.items(), *extra_rows]
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return create_local_df(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(WORD, text or "")


def shingle_set(tokens: Iterable, width: int) -> set[tuple]:
    """Return all shingles of ``width`` tokens. A shorter, non-empty sequence is one shingle."""
    tokens = tuple(tokens)
    return {
        tokens[i : i + width] for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def cluster_by_jaccard(sets: Mapping[Hashable, set], threshold: Fraction) -> dict:
    """Cluster sets by all-pairs Jaccard similarity. Empty sets never match."""
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if (overlap := len(x & y))
        and overlap >= threshold * (len(x) + len(y) - overlap)
    )
    return find_connected_components(sets, edges)


@contextmanager
def counted_pairs() -> Iterator[list[int]]:
    """Record the candidate pair count per linking round (``visitor`` rows times group size)."""
    original_link, counts = linking._link, []

    def link_spy(candidates: Measured, *args: object) -> DataFrame:
        counts_df = candidates.frame.groupBy("meeting").agg(
            expr("count_if(visitor) * count(*) AS n")
        )
        counts.append(sum(row.n for row in counts_df.collect()))
        return original_link(candidates, *args)

    with mock.patch.object(linking, "_link", link_spy):
        yield counts
