"""Test how the operators' shuffles, broadcasts and per-task data scale with input size."""

import random
import re
from collections import Counter
from contextlib import contextmanager
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fourmill.operators.graph import cycles, degrees, search
from fourmill.operators.graph.cores import core_numbers
from fourmill.operators.skew import join_lookups
from fourmill.operators.text import naive_bayes
from fourmill.operators.text.spelling import suggest_spellings
from fourmill.operators.text.topics import assign_topics
from fourmill.settings import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    configured,
    get_shuffle_partitions,
)
from fourmill.sources.tables import create_local_df
from fourmill.streaming.replay import replay
from tests.support import Stop, assert_rows, rows
from tests.test_graph import PlainGraph, make_links_df, make_chain_edges
from tests.test_pruning import run_verified_text_search


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_plans():
    """Capture the physical plan of every DataFrame checkpointed or written in this context."""
    plans = []
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return df

    with (
        mock.patch.object(
            DataFrame, "checkpoint", lambda df: checkpoint(record_plan(df))
        ),
        mock.patch.object(
            DataFrame, "write", property(lambda df: write(record_plan(df)))
        ),
    ):
        yield plans


def test_spelling_patterns_are_never_broadcast(spark):
    # The misspellings are synthetic test data.
    expected = [
        ("window", 9, None, None),
        ("windov", 2, "window", 1),
        ("wnidow", 1, "window", 2),
    ]
    words_df = create_local_df(
        spark, [row[:2] for row in expected], "word string, occurrences bigint"
    )
    with stored_plans() as plans:
        assert_rows(suggest_spellings(words_df), expected)
    assert set(re.findall(r"(\w+Join) \[(?:pattern|rest)#", "".join(plans))) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize(
    "tail", [2, 400], ids=["by sweeps alone", "with a chain left to peel"]
)
def test_core_decomposition_of_large_graph_runs_sweeps_before_peeling(spark, tail):
    clique = [(f"k{a}", f"k{b}") for a in range(30) for b in range(a)]
    spokes = [
        (f"fan{n}", f"k{target}") for n in range(300) for target in range(1 + n % 4)
    ]
    chain = make_chain_edges("t", tail, 1)
    links = [*clique, *spokes, *chain, (chain[-1][1], "k9"), ("k1", "k2"), ("a", "a")]
    metrics = Counter()
    with configured(spark, {ROWS_PER_TASK.key: 120}):
        assert_rows(
            core_numbers(make_links_df(spark, links), metrics),
            PlainGraph(links).page_cores(),
        )
    assert metrics["sweeps"] > 0 and (metrics["passes"] > 0) == (tail > 2)


def test_topic_sampling_does_not_shuffle_by_text_or_block(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(40)]
    texts = [(rng.sample(words, 3),) for _ in range(300)]
    texts_df = create_local_df(spark, texts, "keywords array<string>")
    with configured(spark, {ROWS_PER_TASK.key: 40}), stored_plans() as plans:
        multi_block_rows = rows(assign_topics(texts_df, topics=3, passes=2))
    assert multi_block_rows == rows(assign_topics(texts_df, topics=3, passes=2))
    assert not re.search(r"hashpartitioning\([^)]*\b(text|block)#", "".join(plans))


def test_small_stream_limits_state_partitions_despite_high_session_setting(
    spark, tmp_path
):
    def job(stream, output_dir):
        raise Stop(get_shuffle_partitions(spark))

    df = spark.range(600_000).selectExpr("xxhash64(id) AS noise")
    with configured(spark, {"spark.sql.shuffle.partitions": 500}), pytest.raises(
        Stop
    ) as exc_info:
        replay(df, job, str(tmp_path))
    assert exc_info.value.args == (spark.sparkContext.defaultParallelism,)


def test_bow_tie_with_giant_component_runs_a_single_search(spark):
    star = [link for n in range(9) for link in [(f"p{n}", "hub"), ("hub", f"p{n}")]]
    links = [*star, ("fan", "p1"), ("p2", "end"), ("a", "b"), ("b", "a")]
    with mock.patch.object(cycles, "search", side_effect=search.search) as search_spy:
        assert_rows(
            cycles.bow_tie_regions(make_links_df(spark, links)),
            PlainGraph(links).link_bow_tie(),
        )
    assert search_spy.call_count == 1


def test_common_word_matches_are_scored_without_a_lookup_join(spark):
    rng = random.Random(6)
    words = [f"w{n}" for n in range(6)]
    titles = [rng.choices(words, k=rng.randint(1, 5)) for _ in range(640)]
    with mock.patch(
        "fourmill.operators.text.search.join_lookups", wraps=join_lookups
    ) as lookup_spy:
        run_verified_text_search(spark, titles[600:], titles[:600])
    assert not lookup_spy.called


def get_shuffle_partition_counts(df, key):
    """Return the partition counts of the shuffles whose first partitioning key is ``key``."""
    return set(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#[^)]*, (\d+)\)", get_executed_plan(df)
            ),
        )
    )


def test_prediction_partitions_scale_with_vote_count(spark, tmp_path):
    training_rows = [(["any"], list("abcdefghi")), (["sea"], ["b"])]
    schema = "keywords array<string>, labels array<string>"
    naive_bayes.train(create_local_df(spark, training_rows, schema), str(tmp_path))
    texts_df = spark.range(100).selectExpr("id", "array('any', 'sea') AS keywords")
    with configured(spark, {ROWS_PER_TASK.key: 40}):
        predictions_df = naive_bayes.predict(texts_df, str(tmp_path))
    assert get_shuffle_partition_counts(predictions_df, "id") == {10}
    assert rows(predictions_df) == [(n, "b") for n in range(100)]


def test_page_degree_partitions_scale_with_link_count(spark):
    links_df = spark.range(2000).selectExpr(
        "string(id DIV 2) AS src", "if(id < 0, '', 'hub') AS dst"
    )
    with configured(spark, {ROWS_PER_TASK.key: 40}):
        degrees_df = degrees.page_degrees(links_df)
    assert get_shuffle_partition_counts(degrees_df, "src") == {10}
    spoke_rows = [(str(n), 0, 2, 0, 1, 0) for n in range(1000)]
    assert_rows(degrees_df, [*spoke_rows, ("hub", 2000, 0, 1000, 0, 0)])


def test_adjacency_norm_partitions_scale_with_pair_count(spark):
    links_df = spark.range(2000).selectExpr(
        "string(id DIV 2) AS src", "if(id < 0, '', 'hub') AS dst"
    )
    with configured(spark, {ROWS_PER_TASK.key: 40}):
        norms_df = degrees.adjacency_norms(links_df)
    assert get_shuffle_partition_counts(norms_df, "page_a") == {10}
    assert_rows(norms_df, [(1001, 1000, 4000**0.5, 8000**0.5)])
