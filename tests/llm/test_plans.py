"""Tests for the built-in plans and the corpus pipeline, run on the sample tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, expr, lit

import corpus_pipeline
from fourmill.llm import plans, plans_sql
from fourmill.sources.scratch import materialize
from fourmill.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_matches_sql, rows

REFERENCE_SQL_BY_PLAN = {
    plans.near_duplicate_groups: plans_sql.NEAR_DUPLICATE_GROUPS,
    plans.repeated_passage_cuts: plans_sql.REPEATED_PASSAGE_CUTS,
    plans.exact_duplicate_groups: plans_sql.EXACT_DUPLICATE_GROUPS,
}


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, medium_tables, plan):
    assert_matches_sql(
        plan(spark, medium_tables), medium_tables, REFERENCE_SQL_BY_PLAN[plan]
    )


@pytest.mark.parametrize(
    "plan, table, right, least",
    [
        (plans.document_languages, "documents", "lang_pred = lang", 0.98),
        (plans.toxicity_scores, "labels", "predicted = toxic", 0.92),
        (plans.quality_scores, "labels", "predicted = quality", 0.97),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_tables, tmp_path, plan, table, right, least
):
    result_df = materialize(plan(spark, medium_tables))
    held_out_df = result_df.where("held_out")
    labeled_df = held_out_df.join(plans.read(spark, medium_tables, table), "doc_id")
    assert labeled_df.agg(expr(f"avg(int({right}))")).first()[0] >= least
    is_held_out = f"doc_id IN {tuple(ids(held_out_df))}"
    replacements = {
        "documents": f"if({is_held_out}, 'xx', lang) AS lang, 'elsewhere' AS source",
        "labels": f"if({is_held_out}, 1 - toxic, toxic) AS toxic, if({is_held_out}, 0, quality) AS quality",
    }
    for name, columns in replacements.items():
        altered = duckdb.sql(
            f"SELECT * REPLACE ({columns}) FROM '{medium_tables}/{name}.parquet'"
        )
        altered.write_parquet(str(tmp_path / f"{name}.parquet"))
    assert rows(plan(spark, str(tmp_path))) == rows(result_df)


def test_each_stage_consumes_previous_stage_output(spark, small_tables):
    docs_df, stage_inputs = plans.read(spark, small_tables, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        stage_inputs.append(docs_df)
        docs_df = materialize(stage(spark, docs_df, small_tables))
    _, high_quality_df, deduplicated_df, _, decontaminated_df = stage_inputs
    assert all(
        ids(after) < ids(before)
        for before, after in zip(stage_inputs, stage_inputs[1:])
    )
    assert all(df.dtypes == stage_inputs[0].dtypes for df in stage_inputs)
    assert ids(high_quality_df) == ids(
        plans.quality_scores(spark, small_tables).where("predicted = 1")
    )
    assert ids(deduplicated_df) == ids(
        high_quality_df.groupBy("text").agg(F.max("doc_id").alias("doc_id"))
    )
    benchmark_items = [
        row.text for row in plans.read(spark, small_tables, "benchmark").collect()
    ]
    assert not any(
        item in row.text
        for row in decontaminated_df.collect()
        for item in benchmark_items
    )
    word_counts = [
        sum(len(row.text.split()) for row in df.collect())
        for df in (decontaminated_df, docs_df)
    ]
    assert word_counts[1] / word_counts[0] == pytest.approx(1.5, abs=0.06)
    assert rows(corpus_pipeline.run(spark, small_tables)) == rows(docs_df)
    assert Path(small_tables, "documents.parquet").exists()


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("exact_dedup", {-(2**63), -1, 0, 3}),
        ("near_dedup", {3, 5, 7, 2**63 - 1}),
        ("decontamination", set()),
    ],
)
def test_filters_leave_retained_edge_case_rows_unchanged(
    spark, small_tables, odd, name, dropped
):
    odd = odd.withColumn("a.`b", lit(1))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd, small_tables)
    assert result_df.columns == odd.columns and set(rows(result_df)) <= set(rows(odd))
    assert sorted(row.doc_id for row in result_df.collect()) == sorted(
        EDGE_CASE_TEXTS.keys() - dropped
    )


@pytest.mark.parametrize("name", ["quality", "mixing"])
def test_rows_without_words_or_id_are_dropped(spark, small_tables, odd, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd, small_tables)
    assert result_df.columns == odd.columns
    assert ids(result_df) <= {
        doc_id for doc_id, text in EDGE_CASE_TEXTS.items() if (text or "").strip()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_retains_evaluated_row_when_ids_are_duplicated(spark, small_tables, name):
    join_clause = (
        f"'{small_tables}/documents.parquet' JOIN '{small_tables}/labels.parquet'"
    )
    ((clean_text,),) = duckdb.sql(
        f"""SELECT text FROM {join_clause} USING (doc_id) WHERE quality = 1 AND NOT EXISTS (
            FROM '{small_tables}/benchmark.parquet' item WHERE contains(documents.text, item.text))
        ORDER BY abs(length(text) - 2000), doc_id LIMIT 1"""
    ).fetchall()
    input_rows = [
        ("z", 1, "!", "web"),
        *[("a", 1, clean_text, "web")] * 2,
        ("b", None, clean_text, ""),
    ]
    docs_df = create_local_df(
        spark, input_rows, "note string, doc_id bigint, text string, source string"
    )
    docs_df = docs_df.withColumn("tags", create_map("note", "source"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_tables)
    result_df = result_df.where("copy_no = 1") if name == "mixing" else result_df
    assert result_df.select(docs_df.columns).collect() == [
        ("a", 1, clean_text, "web", {"a": "web"})
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, small_tables, odd, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, odd.limit(0), small_tables).collect()
        == []
    )
