"""Compare iterative and approximate graph algorithms with pure Python references."""

import math
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest

from fourmill.operators.graph import (
    centrality,
    cycles,
    islands,
    neighbourhoods,
    reverse,
    search,
)
from fourmill.operators.graph.cores import core_numbers
from fourmill.operators.graph.sketches import estimate_sources, source_sketches
from fourmill.plans import links as plans
from fourmill.plans import links_sql
from fourmill.settings import ROWS_PER_TASK, configured
from fourmill.sources.store import Store
from fourmill.sources.tables import create_local_df
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    rows,
    write_tables,
)


class PlainGraph:
    """Textbook implementations of the graph algorithms, used to compute expected results."""

    def __init__(self, links):
        self.edges = {link for link in links if None not in link}
        self.pages = sorted({page for edge in self.edges for page in edge})
        self.out = defaultdict(set)
        self.into = defaultdict(set)
        self.near = defaultdict(set)
        for src, dst in self.edges:
            self.out[src].add(dst)
            self.into[dst].add(src)
        for page in self.pages:
            self.near[page] = (self.out[page] | self.into[page]) - {page}

    @staticmethod
    def hops(start, adjacency, max_depth=math.inf):
        distances, frontier, depth = {start: 0}, {start}, 0
        while frontier and depth < max_depth:
            depth += 1
            frontier = (
                set().union(*(adjacency[page] for page in frontier)) - distances.keys()
            )
            distances.update(dict.fromkeys(frontier, depth))
        return distances

    def page_rank(self, iterations=20):
        n = len(self.pages)
        score = dict.fromkeys(self.pages, 1 / n)
        for _ in range(iterations):
            dangling_mass = sum(
                score[page] for page in self.pages if not self.out[page]
            )
            inflow = {
                p: sum(score[s] / len(self.out[s]) for s in self.into[p])
                for p in self.pages
            }
            score = {
                page: 0.15 / n + 0.85 * (inflow[page] + dangling_mass / n)
                for page in self.pages
            }
        return score.items()

    def hubs_and_authorities(self, iterations=10):
        def normalize(scores):
            norm = math.hypot(*scores.values())
            return {page: score / norm for page, score in scores.items()}

        hub = dict.fromkeys(self.pages, 1.0)
        for _ in range(iterations):
            authority = normalize(
                {p: sum(hub[s] for s in self.into[p]) for p in self.pages}
            )
            hub = normalize(
                {p: sum(authority[t] for t in self.out[p]) for p in self.pages}
            )
        return [(page, authority[page], hub[page]) for page in self.pages]

    def link_communities(self, iterations=10):
        labels = {page: page for page in self.pages}
        for _ in range(iterations):
            votes = {page: Counter() for page in self.pages}
            for voter in self.pages:
                for page in self.near[voter] | {voter}:
                    votes[page][labels[voter]] += 1000 // max(len(self.near[voter]), 20)
            labels = {
                p: max(zip(weights.values(), weights))[1]
                for p, weights in votes.items()
            }
        sizes = Counter(labels.values())
        return [(page, label, sizes[label]) for page, label in labels.items()]

    def components(self, forward, backward):
        unassigned = set(self.pages)
        for page in self.pages:
            if page in unassigned:
                members = (
                    self.hops(page, forward).keys() & self.hops(page, backward).keys()
                )
                unassigned -= members
                yield from ((member, page, len(members)) for member in members)

    def weak_components(self):
        return self.components(self.near, self.near)

    def strong_components(self):
        return self.components(self.out, self.into)

    def link_bow_tie(self):
        _, pivot = min(
            (-size, component) for _, component, size in self.strong_components()
        )
        ancestors = self.hops(pivot, self.into)
        descendants = self.hops(pivot, self.out)
        regions = [["apart", "out"], ["in", "core"]]
        return [
            (page, regions[page in ancestors][page in descendants])
            for page in self.pages
        ]

    def page_cores(self):
        remaining = {page: set(neighbours) for page, neighbours in self.near.items()}
        core = 0
        while remaining:
            page = min(remaining, key=lambda page: len(remaining[page]))
            core = max(core, len(remaining[page]))
            for neighbour in remaining.pop(page):
                remaining[neighbour].remove(page)
            yield page, core

    def hops_to_top_page(self):
        hops = self.hops(
            min(self.pages, key=lambda page: -len(self.into[page])), self.into
        )
        for page in self.pages:
            next_hops = [
                t
                for t in self.out[page]
                if page in hops and hops.get(t) == hops[page] - 1
            ]
            yield page, hops.get(page), min(next_hops, default=None)


def make_chain_edges(prefix, length, seed):
    nodes = [f"{prefix}{n}" for n in random.Random(seed).sample(range(length), length)]
    return list(zip(nodes, nodes[1:]))


def make_mixed_graph():
    """Build a hub with a long tail, a ring, chained 2-cycles, isolated components and edge cases."""
    rng = random.Random(5)
    tail = make_chain_edges("t", 30, 1)
    ring = make_chain_edges("r", 12, 2)
    chain = make_chain_edges("c", 24, 3)
    return [
        *((str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(90)),
        *((str(n), "hub") for n in range(60)),
        *(("hub", str(n)) for n in range(20, 55)),
        *tail,
        (tail[-1][1], "hub"),
        *ring,
        (ring[-1][1], ring[0][0]),
        ("3", ring[4][0]),
        *chain,
        *((b, a) for a, b in chain[::2]),
        *[
            ("alone", "alone"),
            ("x", "y"),
            ("x", "y"),
            ("", "01"),
            ("01", "1"),
            ("1", "1"),
        ],
        *[(None, "ghost"), ("ghost", None)],
    ]


def make_links_df(spark, links):
    return create_local_df(spark, links, "src string, dst string")


def read_links(data_dir):
    return rows(run_duckdb_query(data_dir, "SELECT src, dst FROM links"))


@pytest.fixture(scope="module")
def mixed_tables(spark, small_tables, tmp_path_factory):
    crawled = [
        tuple(endpoint and f"w{endpoint}" for endpoint in link)
        for link in read_links(small_tables)
    ]
    links = [
        (*link, None, 1) for link in [*crawled, *make_mixed_graph(), ("hub", "w37")]
    ]
    return write_tables(tmp_path_factory.mktemp("mixed"), links=links)


@pytest.mark.parametrize(
    "plan",
    [
        plans.page_rank,
        plans.hubs_and_authorities,
        plans.link_communities,
        plans.weak_components,
        plans.strong_components,
        plans.link_bow_tie,
        plans.page_cores,
        plans.hops_to_top_page,
    ],
)
def test_iterative_plans(spark, mixed_tables, plan):
    expected = getattr(PlainGraph(read_links(mixed_tables)), plan.__name__)()
    assert_rows(plan(spark, mixed_tables), expected)


@pytest.mark.parametrize(
    ("operator", "plain"),
    [
        (centrality.page_rank, PlainGraph.page_rank),
        (centrality.hubs_and_authorities, PlainGraph.hubs_and_authorities),
        (neighbourhoods.communities, PlainGraph.link_communities),
    ],
)
def test_iterations_with_salted_hubs_and_no_broadcast(
    spark, tiny_limits, operator, plain
):
    assert_rows(
        operator(make_links_df(spark, make_mixed_graph()), 3),
        plain(PlainGraph(make_mixed_graph()), 3),
    )


@pytest.mark.parametrize(
    ("operator", "plain"),
    [
        (cycles.strong_components, PlainGraph.strong_components),
        (search.routes_to_top_page, PlainGraph.hops_to_top_page),
    ],
)
@mock.patch("fourmill.operators.graph.search.PATIENT_PASSES", 4)
def test_components_exceeding_task_limit_stay_distributed(spark, operator, plain):
    with configured(spark, {ROWS_PER_TASK.key: 22}):
        assert_rows(
            operator(make_links_df(spark, make_mixed_graph())),
            plain(PlainGraph(make_mixed_graph())),
        )


def test_long_chain_forms_single_component(spark):
    links = make_chain_edges("p", 3000, 6)
    with configured(spark, {ROWS_PER_TASK.key: 200}):
        components_df = islands.weak_components(make_links_df(spark, links))
    assert_rows(components_df, PlainGraph(links).weak_components())


def test_bow_tie_core_is_largest_scc_not_highest_degree_page(spark):
    ring = [(f"r{n}", f"r{(n + 1) % 50}") for n in range(50)]
    links = [
        *ring,
        *((page, "hub") for page, _ in ring),
        ("hub", "end"),
        ("fan", "r0"),
        ("a", "b"),
    ]
    non_core = [
        ("hub", "out"),
        ("end", "out"),
        ("fan", "in"),
        ("a", "apart"),
        ("b", "apart"),
    ]
    assert_rows(
        cycles.bow_tie_regions(make_links_df(spark, links)),
        [(p, "core") for p, _ in ring] + non_core,
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (islands.weak_components, ("a", "a", 1)),
        (cycles.strong_components, ("a", "a", 1)),
        (search.routes_to_top_page, ("a", 0, None)),
    ],
)
def test_single_self_loop_graph(spark, operator, expected):
    assert rows(operator(make_links_df(spark, [("a", "a")]))) == [expected]


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.cocited_pages, links_sql.COCITED_PAGES),
        (plans.page_triangles, links_sql.PAGE_TRIANGLES),
        (plans.inlink_chunks, links_sql.INLINK_CHUNKS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_do_not_depend_on_size_limits(
    spark, odd_tables, tiny_limits, plan, sql
):
    assert_matches_sql(plan(spark, odd_tables), odd_tables, sql)


def test_edge_reversal_is_lossless(spark, odd_tables, tmp_path):
    restored_df = reverse.reverse_edges(
        plans.reversed_edges(spark, odd_tables, str(tmp_path))
    )
    rejected_df = Store(spark, tmp_path).read(plans.REJECTED_LINKS)
    assert_matches_sql(restored_df.union(rejected_df), odd_tables, "FROM links")


def test_reach_estimates(spark, mixed_tables):
    graph = PlainGraph(read_links(mixed_tables))
    estimates = rows(plans.approx_backlink_reach(spark, mixed_tables))
    assert [row[:2] for row in estimates] == [
        (page, h) for page in graph.pages for h in (1, 2, 3)
    ]
    for page, hops, estimate in estimates:
        exact = len(graph.hops(page, graph.into, hops))
        assert estimate >= 1 and abs(estimate - exact) <= max(0.1 * exact, 2)


def test_distinct_source_estimates(spark, odd_tables):
    exact = rows(run_duckdb_query(odd_tables, links_sql.INLINK_TOTALS))
    assert rows(plans.approx_distinct_sources(spark, odd_tables)) == [
        row[:3] for row in exact
    ]


def test_hub_sketches_are_compact_and_mergeable(spark):
    links = spark.range(300_000).selectExpr(
        "string(id div 3) src", "'hub' dst", "id % 2 batch_no"
    )
    sketches = source_sketches(links, "batch_no")
    assert all(len(row.sketch) < 20_000 for row in sketches.collect())
    assert estimate_sources(sketches).first().source_estimate == pytest.approx(
        100_000, rel=0.03
    )
