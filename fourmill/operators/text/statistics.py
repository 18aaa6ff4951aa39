"""Keyword statistics: distinctive and frequent terms, tag similarity and co-occurrence."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, ln, struct

from fourmill.operators.cooccurrence import Groups, count_shared_groups
from fourmill.operators.ranking import top_k_per_group
from fourmill.operators.skew import (
    Measured,
    join_lookup,
    join_lookups,
    materialize_and_measure,
)
from fourmill.sources.scratch import checkpoint, checkpoint_with_metrics

# The error of a frequent-items sketch tracking n items is below this factor * total / n.
_SKETCH_ERROR_FACTOR = 3.5 * 0.75


def distinctive_terms(counts: DataFrame, tag_col: str, k: int = 10) -> DataFrame:
    """Return the ``k`` words that contribute most to each tag's KL divergence from the corpus.

    ``counts`` has ``word`` and ``occurrences`` per tag. A word's ``score`` is p * ln(p / q), where
    p is its relative frequency within the tag and q is its relative frequency overall.
    """
    counts, metrics = checkpoint_with_metrics(counts, total=F.sum("occurrences"))
    tag_totals = counts.groupBy(tag_col).agg(F.sum("occurrences").alias("tag_total"))
    p = col("occurrences") / col("tag_total")
    q = F.sum("occurrences").over(Window.partitionBy("word")) / lit(metrics["total"])
    scored = join_lookup(counts, tag_totals, tag_col).withColumn("score", p * ln(p / q))
    ranked = top_k_per_group(scored, [tag_col], "score", "word", k)
    return ranked.select(tag_col, "place", "word", "occurrences", "score")


def tag_similarity(counts: DataFrame, tag_col: str) -> DataFrame:
    """Return ``a, b, shared_words, cosine`` for all tags a < b, using their word count vectors."""
    counts = checkpoint(
        counts.selectExpr("word", f"{tag_col} AS tag", "double(occurrences) AS value")
    )
    # Store each tag's norm under an empty-string sentinel word. All tags share that key, so the
    # same pass yields the denominators and the pairs with no shared words.
    norms = counts.groupBy("tag").agg(expr("sqrt(sum(value * value)) AS value"))
    entries = counts.unionByName(norms.withColumn("word", lit("")))
    return (
        Groups.from_rows(entries, "word", struct("tag", "value"))
        .pairs()
        .selectExpr(
            "a.tag AS a",
            "b.tag AS b",
            "group != '' AS real",
            "a.value * b.value AS term",
        )
        .groupBy("a", "b")
        .agg(
            expr("count_if(real) AS shared_words"),
            expr(
                "least(1D, sum(if(real, term, 0)) / sum(if(real, 0, term))) AS cosine"
            ),
        )
    )


def item_lift(df: DataFrame, items_col: Column | str, min_count: int) -> DataFrame:
    """Return ``a, b, shared, lift`` for item pairs that co-occur in at least ``min_count`` arrays.

    Lift is the ratio of observed co-occurrences to those expected under independence.
    """
    groups = Groups.from_arrays(df, items_col)
    pairs = _join_item_counts(
        count_shared_groups(groups, min_count),
        materialize_and_measure(groups.item_counts()),
    )
    lift = f"double(shared) * {groups.total_weight()} / (double(count_a) * count_b) AS lift"
    return pairs.selectExpr("a", "b", "shared", lift)


def item_overlap(df: DataFrame, items_col: Column | str) -> DataFrame:
    """Return ``a, b, shared, overlap`` for items a <= b, where ``overlap`` is the Jaccard index."""
    groups = Groups.from_arrays(df, items_col)
    counts = materialize_and_measure(groups.item_counts())
    self_pairs = counts.frame.select("item", "item", "group_count")
    pairs = _join_item_counts(count_shared_groups(groups).union(self_pairs), counts)
    return pairs.selectExpr(
        "a", "b", "shared", "shared / (count_a + count_b - shared) AS overlap"
    )


def _join_item_counts(pairs: DataFrame, counts: Measured) -> DataFrame:
    lookups = {
        "a": counts.pick(a="item", count_a="group_count"),
        "b": counts.pick(b="item", count_b="group_count"),
    }
    return join_lookups(pairs, lookups, costly=True)


def frequent_terms(
    df: DataFrame, tag_col: str, share: float, tolerance: float
) -> DataFrame:
    """Return ``word, estimate, total`` for words that make up more than ``share`` of a tag's rows.

    Each tag is summarised by a mergeable frequent-items sketch of fixed size, so the vocabulary
    is never shuffled. No word above ``share`` is missed, none below ``share - tolerance`` is
    reported, and the estimation error is at most half of ``tolerance`` times the total.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("expected 0 < tolerance < share <= 1")
    max_reported = math.ceil(1 / (share - tolerance))
    max_tracked = max(max_reported, math.ceil(_SKETCH_ERROR_FACTOR / (tolerance / 2)))
    top_k = expr(f"approx_top_k(word, {max_reported}, {max_tracked}) AS top")
    return (
        df.groupBy(tag_col)
        .agg(top_k, count("*").alias("total"))
        .selectExpr(tag_col, "inline(top) AS (word, estimate)", "total")
        .where(col("estimate") >= col("total") * (share - tolerance / 2))
    )
