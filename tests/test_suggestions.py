"""Pure-Python reference model and shuffle volume test for link suggestions."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from fourmill.plans import links
from fourmill.settings import BROADCAST_BYTES, ROWS_PER_TASK, configured
from tests.support import rows, write_tables

LINKS_SCHEMA = "src string, dst string"

# Force multiple blocks, with a per-task row limit below the hub's out-degree in ``make_web_graph``.
NO_BROADCAST_CONF = {BROADCAST_BYTES.key: 1, ROWS_PER_TASK.key: 100}


def make_web_graph(num_pages):
    """Generate edges for 30-page sites and two hubs: half of all pages link to one, and the other links to half."""
    rng = random.Random(num_pages)
    edges = {
        (n, n - n % 30 + rng.randrange(30))
        for n in range(num_pages)
        for _ in range(n % 16)
    }
    edges |= {(n, 0) for n in range(0, num_pages, 2)} | {
        (1, n) for n in range(num_pages // 2)
    }
    return {(str(src), str(dst)) for src, dst in edges if src != dst}


def reference_candidates(edges, k, max_neighbours):
    """Yield each new candidate link with its feature bucket, random-walk score and target in-degree."""
    degree = Counter()
    in_degree = Counter(dst for _, dst in edges)
    adjacency = defaultdict(set)
    for src, dst in edges:
        degree.update((src, dst))
        adjacency[src].add(dst)
        adjacency[dst].add(src)

    def top_by_in_degree(pages, limit):
        return sorted(pages, key=lambda page: (-in_degree[page], page))[:limit]

    for src in {src for src, _ in edges}:
        neighbours = top_by_in_degree(adjacency[src], max_neighbours)
        walk_scores = Counter(
            dict.fromkeys(neighbours + top_by_in_degree(degree, k + k // 2), 0)
        )
        for via in sorted(adjacency[src], key=lambda page: (degree[page], page))[
            :max_neighbours
        ]:
            for dst in top_by_in_degree(adjacency[via], max_neighbours):
                walk_scores[dst] += math.floor(1 / (1e-12 * degree[src] * degree[via]))
        for dst, walk_score in walk_scores.items():
            if dst != src and (src, dst) not in edges:
                score_bin = math.floor(math.log(walk_score * 1e-12 + 0.002, 2))
                bucket = (
                    dst in neighbours,
                    score_bin,
                    math.floor(2 * math.log(1 + in_degree[dst])),
                )
                yield (src, dst), bucket, walk_score, in_degree[dst]


def reference_suggestions(edges, holdout_edges, k, max_neighbours):
    trials = Counter()
    hits = Counter()
    candidates_by_src = defaultdict(list)
    for pair, bucket, *_ in reference_candidates(
        edges - holdout_edges, k, max_neighbours
    ):
        trials[bucket] += 1
        hits[bucket] += pair in holdout_edges
    for (src, dst), bucket, walk_score, in_degree in reference_candidates(
        edges, k, max_neighbours
    ):
        hit_rate = hits[bucket] / (trials[bucket] + 30) if bucket in trials else -1
        candidates_by_src[src].append((-hit_rate, -walk_score, -in_degree, dst))
    in_degree = Counter(dst for _, dst in edges)
    pages = sorted(
        {page for edge in edges for page in edge},
        key=lambda page: (-in_degree[page], page),
    )
    for src in {src for src, _ in edges}:
        fallback_pages = [
            page for page in pages if page != src and (src, page) not in edges
        ]
        ranked = list(
            dict.fromkeys(
                [entry[-1] for entry in sorted(candidates_by_src[src])] + fallback_pages
            )
        )
        yield from ((src, rank, dst) for rank, dst in enumerate(ranked[:k], 1))


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_shuffle_bytes_per_link_are_bounded(spark, tmp_path):
    edges = make_web_graph(3000)
    tables_dir = write_tables(
        tmp_path / "tables", links=[(*edge, None, 1) for edge in sorted(edges)]
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with configured(spark, {BROADCAST_BYTES.key: 10_000, ROWS_PER_TASK.key: 10_000}):
        suggestions_df = links.suggest_links_job(
            spark, tables_dir, str(tmp_path / "output")
        )
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 100 * len(edges)
    training_edges = {
        edge for edge in edges if zlib.crc32(" ".join(edge).encode()) % 10
    }
    assert suggestions_df.count() == 10 * len({src for src, _ in training_edges})
