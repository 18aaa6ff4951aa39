"""Test the generic operators on skewed data, where one hot key holds a third of the rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from fourmill.operators.cooccurrence import Groups, count_shared_groups
from fourmill.operators.lists import sorted_chunks
from fourmill.operators.ranking import top_k_per_group
from fourmill.operators.skew import (
    HotKeys,
    compact,
    join_lookup,
    materialize_and_measure,
)
from fourmill.settings import (
    BROADCAST_BYTES,
    MEMBERS_PER_BLOCK,
    ROWS_PER_TASK,
    configured,
)
from fourmill.sources.scratch import release
from fourmill.sources.tables import create_local_df
from tests.support import assert_rows, physical_plan, rows


@pytest.fixture(scope="module")
def entries():
    rng = random.Random(1)
    uniform_rows = [
        (f"k{rng.randrange(100)}", str(rng.randrange(999))) for _ in range(600)
    ]
    hot_rows = [("hot", str(rng.randrange(999))) for _ in range(150)] + [
        ("hot", "5")
    ] * 150
    return rng.sample(uniform_rows + hot_rows, 900)


@pytest.fixture
def table(spark, entries):
    return create_local_df(spark, entries, "key string, value string")


def build_lists(entries):
    values_by_key = defaultdict(list)
    for key, value in sorted(entries):
        values_by_key[key].append(value)
    return values_by_key


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, table, tiny_limits, how):
    facts_df = table.withColumn("key", expr("if(key LIKE 'k1%', NULL, key)"))
    lookup_df = create_local_df(
        spark, [("hot", 1), ("hot", 2), ("k7", 3), (None, 4)], "key string, n int"
    )
    joined_df = join_lookup(facts_df, lookup_df, "key", how)
    assert "_salt" in physical_plan(joined_df)
    assert_rows(joined_df, rows(facts_df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("hot_key", [-1, None])
def test_salting_distributes_hot_key_detected_by_sampling(spark, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    facts_df = spark.range(90_000).withColumn("key", key)
    with configured(spark, {ROWS_PER_TASK.key: 2000}):
        hot_keys = HotKeys.find(facts_df, "key")
    assert [row[0] for row in hot_keys.shards.frame.collect()] == [hot_key]
    assert (
        hot_keys.salt(facts_df)
        .groupBy("key", "_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2500
    )


def test_salts_every_key_when_many_keys_are_hot(spark):
    facts_df = spark.range(360_000).selectExpr("id", "id % 12000 AS key")
    lookup_df = spark.range(12_000).selectExpr("id AS key", "-id AS value")
    with configured(spark, {ROWS_PER_TASK.key: 3, BROADCAST_BYTES.key: 1}):
        shard_sizes_df = (
            HotKeys.find(facts_df, "key").salt(facts_df).groupBy("key", "_salt").count()
        )
        assert shard_sizes_df.agg(F.max("count")).first()[0] <= 15
        assert (
            join_lookup(facts_df, lookup_df, "key").where("value = -key").count()
            == 360_000
        )


def test_small_table_is_compacted_to_one_file_and_deleted_on_release(spark):
    compacted = compact(spark.range(50, numPartitions=50))
    (file,) = compacted.frame.inputFiles()
    assert compacted.rows == compacted.frame.count() == 50
    release(spark.read.parquet(file))
    assert Path(urlparse(file).path).exists()
    release(compacted.frame)
    assert not Path(urlparse(file).path).exists()


def test_salts_are_deterministic_when_partition_is_recomputed(table, tiny_limits):
    hot_keys = HotKeys.find(table, "key")
    original_df = table.withColumn("total", lit(0.3))
    retried_df = table.sortWithinPartitions(desc("value")).withColumn(
        "total", lit(0.1 + 0.2)
    )
    assert rows(hot_keys.salt(original_df).drop("total")) == rows(
        hot_keys.salt(retried_df).drop("total")
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with configured(spark, {BROADCAST_BYTES.key: 1000}):
        assert materialize_and_measure(spark.range(3)).fits_broadcast
        for payload in (
            "repeat('x', 500)",
            "sequence(1, 100)",
            "array(array(repeat('x', 500)))",
        ):
            assert not materialize_and_measure(
                spark.range(3).selectExpr(f"{payload} AS load")
            ).fits_broadcast


@pytest.mark.parametrize("size", [7, 1000])
def test_sorted_chunks(table, entries, any_limits, size):
    expected = [
        (key, start // size + 1, values[start : start + size])
        for key, values in build_lists(entries).items()
        for start in range(0, len(values), size)
    ]
    assert_rows(sorted_chunks(table, "key", "value", "values", size), expected)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_applies_partial_limit_before_final_ranking(spark, k):
    scores_df = spark.range(6000).selectExpr("id % 2 AS side", "id % 7 AS score", "id")
    top_k_df = top_k_per_group(scores_df, ["side"], "score", "id", k)
    assert any(marker in physical_plan(top_k_df) for marker in ("Partial", "_part"))
    expected = [
        (side, row_id % 7, row_id, rank)
        for side in (0, 1)
        for rank, row_id in enumerate(
            sorted(range(side, 6000, 2), key=lambda n: -(n % 7))[:k], 1
        )
    ]
    assert_rows(top_k_df, expected)


@pytest.fixture(scope="module")
def sets():
    rng = random.Random(2)
    large = [rng.sample(range(60), size) for size in (50, 40, 30, 20, 12, 9)]
    small = [rng.sample(range(70), rng.randrange(5)) for _ in range(80)]
    return [*large, large[1], *small, *small[:20], None]


def reference_pair_counts(sets, min_shared):
    counts = Counter(
        pair for members in sets for pair in combinations(sorted(members or []), 2)
    )
    return [(*pair, count) for pair, count in counts.items() if count >= min_shared]


def reference_top_partners(pairs, k):
    partners = defaultdict(list)
    for a, b, shared in pairs:
        partners[a].append((-shared, b))
        partners[b].append((-shared, a))
    return {item: sorted(candidates)[:k] for item, candidates in partners.items()}


def make_groups(spark, sets):
    return Groups.from_arrays(
        create_local_df(spark, zip(sets), "items array<int>"), "items"
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_cooccurrence_counts_with_masked_and_blocked_groups(
    spark, sets, tiny_limits, min_shared
):
    assert_rows(
        count_shared_groups(make_groups(spark, sets), min_shared),
        reference_pair_counts(sets, min_shared),
    )


def test_pair_pruning_preserves_top_k_partners(spark, sets):
    with configured(spark, {MEMBERS_PER_BLOCK.key: 25}):
        retained_pairs = rows(count_shared_groups(make_groups(spark, sets), 2, best=3))
    all_pairs = reference_pair_counts(sets, 2)
    assert set(retained_pairs) < set(all_pairs)
    assert reference_top_partners(retained_pairs, 3) == reference_top_partners(
        all_pairs, 3
    )


def test_pair_count_is_linear_for_two_large_groups(spark):
    members_df = spark.range(60_000).selectExpr("id % 2 AS source", "id div 2 AS page")
    pairs_df = count_shared_groups(
        Groups.from_rows(members_df, "source", "page"), 2, best=1
    )
    assert rows(pairs_df.groupBy("a", "shared").count()) == [
        (0, 2, 29_999),
        (1, 2, 29_998),
    ]


def test_pair_count_is_linear_for_a_hundred_large_groups(spark):
    members_df = spark.range(400_000).selectExpr(
        "id % 100 AS source", "id div 100 AS page"
    )
    pairs_df = count_shared_groups(
        Groups.from_rows(members_df, "source", "page"), 2, best=1
    )
    assert rows(pairs_df.groupBy("a", "shared").count()) == [
        (0, 100, 3_999),
        (1, 100, 3_998),
    ]
