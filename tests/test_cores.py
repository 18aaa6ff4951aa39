"""Graph partitioning and k-core decomposition on graphs that converge slowly."""

import random
from collections import Counter
from unittest import mock

import pytest

from fourmill.operators.graph.cores import core_numbers
from fourmill.settings import BROADCAST_BYTES, ROWS_PER_TASK, configured
from tests.support import assert_rows, rows
from tests.test_graph import PlainGraph, make_links_df


def strip(length, width):
    """Return edges linking each node in a shuffled sequence to the next `width` nodes."""
    nodes = random.Random(length).sample(range(length), length)
    return [(a, b) for n, a in enumerate(nodes) for b in nodes[n + 1 : n + 1 + width]]


def run_verified_decomposition(spark, edges, limits):
    """Check k-core decomposition against sequential peeling and return its work counters."""
    links = [(f"p{a}", f"p{b}") for a, b in edges]
    metrics = Counter()
    with configured(spark, limits):
        assert_rows(
            core_numbers(make_links_df(spark, links), metrics),
            PlainGraph(links).page_cores(),
        )
    return metrics


@pytest.mark.parametrize(
    "limits, most_passes", [({}, 6), ({ROWS_PER_TASK.key: 1500}, 12)]
)
def test_long_strip_with_redundant_edges_converges_in_few_passes(
    spark, limits, most_passes
):
    metrics = run_verified_decomposition(spark, strip(3000, 3), limits)
    assert metrics["passes"] <= most_passes
    assert metrics["peeled"] < 0.7 * metrics["passes"] * metrics["pieces"]


@mock.patch("fourmill.operators.graph.cores._FIRST_COLLAPSE", 2)
def test_chain_across_many_partitions_converges_in_few_passes(spark):
    assert (
        run_verified_decomposition(spark, strip(2000, 1), {ROWS_PER_TASK.key: 100})[
            "passes"
        ]
        <= 4
    )


@pytest.mark.parametrize(
    "limits", [{}, {ROWS_PER_TASK.key: 500}], ids=["one piece", "many"]
)
def test_finalized_shells_are_pruned_before_core_converges(spark, limits):
    rng = random.Random(2)
    core_edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(600)]
    periphery_edges = [
        (page, rng.randrange(60))
        for page in range(60, 1500)
        for _ in range(1 + page % 2)
    ]
    assert (
        run_verified_decomposition(spark, core_edges + periphery_edges, limits)["shed"]
        >= 1440
    )


def test_handles_hubs_and_cliques_without_broadcast(spark):
    rng = random.Random(1)
    edges = [
        (rng.randrange(page + 1), page)
        for page in range(150)
        for _ in range(1 + page % 4)
    ]
    edges += [(-1, page) for page in range(300)] + [
        (a, b) for a in range(9) for b in range(a)
    ]
    run_verified_decomposition(
        spark, edges, {ROWS_PER_TASK.key: 250, BROADCAST_BYTES.key: 1}
    )
