"""From raw documents to a training mix: filter, deduplicate, decontaminate, then mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables, and returns the retained rows with all input columns preserved,
regardless of their names. Every stage processes text without truncation, returns empty output for
empty input, and drops rows with a null id. Duplicate ids resolve to the row with the greatest text,
then source; that row is used for both evaluation and output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fourmill.llm import plans
from fourmill.llm.corpus import deduplicate_by_id
from fourmill.llm.decontamination import find_overlaps
from fourmill.llm.exact_duplicates import group_exact_duplicates
from fourmill.llm.near_duplicates import group_near_duplicates
from fourmill.operators.skew import compact, join_lookup
from fourmill.session import get_session
from fourmill.sources.scratch import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    score = plans.quality_model(spark, sf_dir).score("text")
    return _deduplicate_by_id(docs).where(score >= plans.DECISION_SCORE)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null text is treated as empty."""
    return _exclude_documents(docs, group_exact_duplicates(docs).where("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar texts, keeping the smallest id. All null and blank texts are retained."""
    return _exclude_documents(docs, group_near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and blank texts are retained."""
    return _exclude_documents(
        docs, find_overlaps(docs, plans.read(spark, sf_dir, "benchmark"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target mix weights. Documents with no words are dropped.

    Copies are numbered from 1 in ``copy_no``, which overwrites any existing column of that name.
    """
    sampled_df = plans.standard_mix(docs).where("copies > 0")
    copies_df = sampled_df.selectExpr(
        "doc_id", "explode(sequence(1, copies)) AS copy_no"
    )
    return join_lookup(
        _deduplicate_by_id(docs.drop("copy_no")), compact(copies_df), "doc_id"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _quoted_column_names(docs: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in docs.columns]


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per id, selecting the same row that the operators evaluate."""
    priority_cols = [name for name in ("text", "source") if name in docs.columns]
    other_cols = _quoted_column_names(docs.drop("doc_id", *priority_cols))
    return deduplicate_by_id(docs, *priority_cols, *other_cols).select(
        *_quoted_column_names(docs)
    )


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    ids = compact(excluded_df.select("doc_id").distinct())
    return join_lookup(_deduplicate_by_id(docs), ids, "doc_id", "left_anti").select(
        *_quoted_column_names(docs)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
