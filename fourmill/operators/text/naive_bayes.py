"""A naive Bayes text classifier stored as two tables, so the vocabulary size is unbounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    inline,
    lit,
    log1p,
    struct,
)

from fourmill.operators.skew import join_lookup, materialize_and_measure
from fourmill.settings import estimate_aggregation_partitions
from fourmill.sources.store import Dataset, Store

PRIORS = Dataset("priors", "label string, prior bigint")
WEIGHTS = Dataset("weights", "word string, label string, prior bigint, weight bigint")

# Logarithms are stored as fixed-point integers so that scores don't depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def train(texts: DataFrame, model_dir: str, smoothing: float = 10.0) -> None:
    """Train on the ``keywords`` and ``labels`` arrays of ``texts`` and save the model.

    Each word gets ``smoothing`` pseudo-counts, split according to the overall label distribution.
    Unseen word-label pairs then have zero weight, which keeps the model sparse.
    """
    labelled = texts.selectExpr(
        "explode(labels) AS label", "array_distinct(keywords) AS words"
    )
    label_stats = materialize_and_measure(
        labelled.groupBy("label").agg(
            expr(f"bigint(ln(count(*)) * {_FIXED_POINT_SCALE}) AS prior"),
            expr("sum(size(words)) AS label_words"),
        )
    )
    total_words = label_stats.frame.agg(F.sum("label_words")).first()[0] or 1
    counts = (
        labelled.selectExpr("label", "explode(words) AS word")
        .groupBy("word", "label")
        .count()
    )
    pseudo_count = col("label_words") * (smoothing / total_words)
    weight = (log1p(col("count") / pseudo_count) * _FIXED_POINT_SCALE).cast("bigint")
    with Store(texts.sparkSession, model_dir).change() as change:
        change.replace(PRIORS, label_stats.frame)
        change.replace(
            WEIGHTS,
            join_lookup(counts, label_stats, "label").withColumn("weight", weight),
        )


def predict(texts: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``keywords`` with the most likely ``label``. The other columns must be a unique key.

    Texts with no known words get the most frequent label. An empty model returns no rows.
    """
    model = Store(texts.sparkSession, model_dir)
    key_cols = [name for name in texts.columns if name != "keywords"]
    majority_class = model.read(PRIORS).orderBy(desc("prior"), desc("label")).first()
    if majority_class is None:
        return texts.selectExpr(*key_cols, "string(NULL) AS label").where("false")
    votes = expr("collect_list(struct(label, prior, weight)) AS votes")
    weights = materialize_and_measure(model.read(WEIGHTS).groupBy("word").agg(votes))
    words = texts.selectExpr(
        *key_cols, "explode_outer(array_distinct(keywords)) AS word"
    )
    # Shuffle each word's votes as a single row, but size the partitions for the exploded rows.
    max_votes = weights.frame.agg(expr("max(size(votes))")).first()[0] or 0
    num_partitions = estimate_aggregation_partitions(
        texts.sparkSession, words.count() * (max_votes + 1)
    )
    # Among labels with no supporting words, only the majority class can have the highest score.
    fallback = {
        "label": majority_class.label,
        "prior": majority_class.prior,
        "weight": 0,
    }
    fallback = array(
        struct(*(lit(value).alias(name) for name, value in fallback.items()))
    )
    return (
        join_lookup(words, weights, "word", "left")
        .repartition(num_partitions, *key_cols)
        .select(*key_cols, inline(coalesce(concat("votes", fallback), fallback)))
        .groupBy(*key_cols, "label", "prior")
        .agg(expr("prior + sum(weight) AS score"))
        .groupBy(*key_cols)
        .agg(expr("max(struct(score, label)).label AS label"))
    )
