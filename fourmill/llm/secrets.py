"""Secret scanning: a permissive regex finds candidates, and a random forest classifies them."""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    regexp_extract_all,
    reverse,
)

from fourmill.llm.corpus import map_texts, deduplicate_by_id, make_text_udf
from fourmill.llm.dictionary import KEY_LENGTH, Dictionary
from fourmill.llm.tokens import decode_strings
from fourmill.operators.arrays import to_lists
from fourmill.operators.skew import compact
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import release

register_module_by_value(__name__)

# Matches a value after an assignment operator or a command-line flag, or a long run of characters
# typical of API keys.
CANDIDATE = re.compile(
    r"""(?:[=:]>?\s*+|-(?<![\w-]-)-?[A-Za-z][\w-]*+\s++(?![-=:]))["']?([^\s"',;]{6,})"""
    rf"""|(?<![\w+/-])([A-Za-z0-9_+/-]{{{KEY_LENGTH},}})(?![\w+/-])"""
)

_CONTEXT_CHARS = 60
_NEIGHBOURS = 3


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Extract candidate credentials as ``doc_id, path, start, value, before, after``.

    ``path`` names the column holding each document's source path. ``start`` is a zero-based
    character offset, and ``before`` and ``after`` hold the surrounding context.
    """

    def extract_candidates(batch: pa.RecordBatch) -> list:
        rows = []
        starts = []
        values = []
        contexts_before = []
        contexts_after = []
        for row, text in enumerate(decode_strings(batch["text"])):
            for match in CANDIDATE.finditer(text):
                start, end = match.span(match.lastindex)
                rows.append(row)
                starts.append(start)
                values.append(text[start:end])
                contexts_before.append(text[max(start - _CONTEXT_CHARS, 0) : start])
                contexts_after.append(text[end : end + _CONTEXT_CHARS])
        doc_metadata = batch.select(["doc_id", "path"]).take(pa.array(rows, pa.int64()))
        return [*doc_metadata.columns, starts, values, contexts_before, contexts_after]

    docs = deduplicate_by_id(
        docs.select("doc_id", "text", col(path).alias("path")), "text", "path"
    )
    schema = "doc_id bigint, path string, start bigint, value string, before string, after string"
    return map_texts(docs, extract_candidates, schema)


@dataclass(frozen=True)
class SecretScanner:
    """A random forest classifier that separates credentials from false positives.

    ``forest`` is a constant score if the training data had fewer than two classes.
    """

    dictionary: Dictionary
    forest: PipelineModel | float

    def scan(
        self, docs: DataFrame, path: str = "path", threshold: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id, start, length, score, is_secret`` per candidate, but never its value.

        Null or empty texts yield no candidates, null paths are treated as empty, texts are never
        truncated, and empty input returns no rows. The threshold is inclusive. Rows with a null id
        and extra columns are ignored, and rows are deduplicated by id.
        """
        candidates = find_candidates(docs, path)
        if isinstance(self.forest, float):
            scored = candidates.withColumn("score", lit(self.forest))
        else:
            scored = self.forest.transform(
                _vectorize_shape(_add_features(candidates, self.dictionary))
            )
            scored = scored.withColumn("score", vector_to_array(col("probability"))[1])
        return scored.select(
            *("doc_id", "start", length("value").alias("length"), "score"),
            (col("score") >= threshold).alias("is_secret"),
        )


def fit_secret_scanner(
    findings: DataFrame,
    dictionary: Dictionary,
    n_trees: int = 40,
    max_depth: int = 10,
    n_hash_features: int = 512,
    seed: int = 0,
) -> SecretScanner:
    """Fit a scanner on labelled findings: the columns of ``find_candidates`` plus ``is_secret``.

    The features are the value's shape and three bags of words (before the value, after it and in
    its path), each hashed into ``n_hash_features`` features. Unlabelled findings are ignored and
    null strings are treated as empty. With no findings, every candidate is flagged as a secret.
    With only one class, the scanner always predicts that class.
    """
    findings = findings.where("is_secret IS NOT NULL").selectExpr(
        "path", "value", "before", "after", "double(is_secret) AS label"
    )
    # Make partitioning and row order deterministic, because bootstrap sampling depends on both.
    findings = findings.repartition(*findings.columns).sortWithinPartitions(
        *findings.columns
    )
    examples = compact(
        _add_features(findings, dictionary).drop("value", "before", "after")
    ).frame
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SecretScanner(dictionary, 1.0 if min_label is None else min_label)
    hashing_stages = [
        HashingTF(
            inputCol=f"{name}_words",
            outputCol=f"{name}_cues",
            numFeatures=n_hash_features,
        )
        for name in ("path", "before", "after")
    ]
    feature_cols = ["shape", *(stage.getOutputCol() for stage in hashing_stages)]
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    ).setMaxMemoryInMB(32)
    size_hint = VectorSizeHint(inputCol="shape", size=dictionary.shapes([""]).shape[1])
    stages = [
        size_hint,
        *hashing_stages,
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        forest,
    ]
    # Copying drops the training summary, which would serialize the SparkSession into every task.
    model = Pipeline(stages=stages).fit(_vectorize_shape(examples)).copy()
    release(examples)
    return SecretScanner(dictionary, model)


def _vectorize_shape(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("shape", array_to_vector(col("shape")))


def _add_features(candidates: DataFrame, dictionary: Dictionary) -> DataFrame:
    def compute_shape_features(values: pa.Array) -> pa.Array:
        return to_lists(dictionary.shapes(decode_strings(values)))

    def tokenize(col_name: str) -> Column:
        text = lower(coalesce(col_name, lit("")))
        return regexp_extract_all(text, lit(r"""\p{L}+|[=:]"""), 0)

    return candidates.withColumns(
        {
            "shape": make_text_udf(compute_shape_features, "array<double>")("value"),
            "path_words": tokenize("path"),
            "before_words": F.slice(reverse(tokenize("before")), 1, _NEIGHBOURS),
            "after_words": F.slice(tokenize("after"), 1, _NEIGHBOURS),
        }
    )
