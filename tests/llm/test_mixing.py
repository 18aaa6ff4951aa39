import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from fourmill.llm.mixing import assign_round_robin_weights, mix_sources
from fourmill.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tests.support import assert_rows, physical_plan, rows


@pytest.fixture
def corpus(spark):
    """Return a skewed corpus with one hot source, three regular sources and a small null source."""
    return spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id * 7 % 23)) AS text",
        "CASE WHEN id < 60 THEN NULL WHEN id % 2 = 0 THEN 'hot' ELSE 's' || id % 3 END AS source",
    )


def reference_budget_allocation(sizes, weights, budget, max_epochs):
    targets, remaining = {}, budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        scale = remaining / sum(weights[source] for source in unallocated)
        capped = {
            s: max_epochs * sizes[s]
            for s in unallocated
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in unallocated}
        remaining -= sum(capped.values())
    return targets


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = create_local_df(
        spark, [(s,) for s in ("b", None, "é", "B", "b", "")], "source string"
    )
    expected = [("", 3), ("B", 1), ("b", 2), ("é", 3), (None, 1)]
    assert_rows(assign_round_robin_weights(docs_df, (3, 1, 2)), expected)


def test_mixes_match_hash_order_reference_and_are_nested(corpus, crowded):
    weights_df = assign_round_robin_weights(corpus, (3, 1, 2))
    budgets = [0.0, 0.3, 1.5, 5.0]
    mix_df = mix_sources(corpus, weights_df, budgets)
    sort_key = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    mix_pdf = (
        mix_df.withColumn("ticket", sort_key)
        .fillna("none")
        .toPandas()
        .sort_values("ticket")
    )
    for budget, budget_pdf in mix_pdf.groupby("budget"):
        sizes = budget_pdf.groupby("source")["size"].sum().to_dict()
        targets = reference_budget_allocation(
            sizes, dict(weights_df.fillna("none").collect()), budget, 2
        )
        for source, source_pdf in budget_pdf.groupby("source"):
            assert source_pdf["target"].to_numpy() == pytest.approx(targets[source])
            epochs, remainder = divmod(targets[source], sizes[source])
            has_extra_copy = (
                source_pdf["size"].cumsum() - source_pdf["size"] / 2 <= remainder
            )
            assert (
                source_pdf["taken"] == source_pdf["size"] * (epochs + has_extra_copy)
            ).all()
    copies = mix_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies.diff(axis=1).fillna(0) >= 0).all(axis=None) and copies.max(
        axis=None
    ) == 2
    assert not any(
        node in physical_plan(mix_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_handles_high_cardinality_sources(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id * id % 97)) AS text",
        "if(id % 3 = 0, 'hot', 'host' || id DIV 2) AS source",
    )
    mix_pdf = mix_sources(
        docs_df, assign_round_robin_weights(docs_df, (3, 1, 2)), [1.2]
    ).toPandas()
    by_source = mix_pdf.groupby("source")
    sizes = by_source["size"].sum().to_dict()
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = by_source["target"].first()
    assert targets.to_dict() == pytest.approx(
        reference_budget_allocation(sizes, weights, 1.2, 2)
    )
    assert (
        (by_source["taken"].sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()


def test_mix_is_independent_of_partitioning_and_excludes_unweighted_sources(
    spark, corpus
):
    weight_rows = [
        ("hot", 1.0),
        ("hot", 1.0),
        (None, 0.001),
        ("s1", None),
        ("s2", -1.0),
        ("gone", 9.0),
    ]
    weights_df = create_local_df(spark, weight_rows, "source string, weight double")
    mix_df = mix_sources(corpus, weights_df, [0.2])
    assert rows(mix_df) == rows(mix_sources(corpus.repartition(5), weights_df, [0.2]))
    assert {row.source for row in mix_df.where("target > 0").collect()} == {"hot", None}


def test_edge_case_rows(odd):
    mix_df = mix_sources(odd, assign_round_robin_weights(odd, [1]), [2.0])
    sizes = {doc_id: len(split_words(text)) for doc_id, text in EDGE_CASE_TEXTS.items()}
    expected = [(doc_id, size, 2 * bool(size)) for doc_id, size in sizes.items()]
    assert_rows(mix_df.select("doc_id", "size", "copies"), expected)


def test_empty_input(odd):
    assert (
        mix_sources(
            odd.limit(0), assign_round_robin_weights(odd.limit(0), [1])
        ).collect()
        == []
    )
