"""Mine collocations: phrases whose words co-occur far more often than expected by chance."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, expr, inline, lit

from fourmill.llm.ngrams import count_frequent_ngrams
from fourmill.operators.ranking import first_k_per_group
from fourmill.operators.skew import (
    Measured,
    join_lookup,
    join_lookups,
    materialize_and_measure,
)

# Default for documents with a null group: the language code for "undetermined".
UNKNOWN_GROUP = "und"

_SCALE = 1000


def mine_collocations(
    docs: DataFrame,
    group: str = "lang",
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in a group.

    A phrase never crosses punctuation or a line break (see ``ngrams``). Each two-way split scores
    floor(1000 * count * n_words / (left_count * right_count)) in exact arithmetic. The phrase's
    ``score`` is the minimum, with ties going to the earliest split. A phrase is dropped if a longer
    frequent phrase containing it has at least ``nested_percent`` percent of its count.

    Returns ``group, phrase, count, left_count, right_count, n_words, score``. Null text is treated
    as empty, texts are never truncated, and a null group becomes ``UNKNOWN_GROUP``. All rows are
    counted, including duplicates and rows without an id. Extra columns are ignored, and empty input
    produces no rows.
    """
    if max_words < 2 or not 0 < nested_percent <= 100:
        raise ValueError(
            "a phrase has two words or more, and nested_percent is from 1 to 100"
        )
    texts = docs.select(
        coalesce(col(group).cast("string"), lit(UNKNOWN_GROUP)),
        coalesce("text", lit("")),
    )
    counts = count_frequent_ngrams(texts.toDF("group", "text"), min_count, max_words)
    splits = _split_phrases(counts.frame)
    totals = materialize_and_measure(
        counts.frame.where("phrase = ''").selectExpr("group", "count AS n_words")
    )
    to_decimal = "cast({} AS decimal(19))".format
    score_expr = f"""{_SCALE} * {to_decimal("count")} * n_words DIV ({to_decimal("left_count")} * right_count)"""
    # Checking one-word extensions is enough: any longer one contains one that is at least as frequent.
    extensions = splits.select(inline(array("left", "right")), "count").groupBy(
        "group", "phrase"
    )
    return (
        join_lookup(_with_part_counts(splits, counts), totals, "group")
        .groupBy("group", "phrase", "count", "n_words")
        .agg(
            expr(
                f"min(struct({score_expr} AS score, cut, left_count, right_count)) AS weakest"
            )
        )
        .join(
            extensions.agg(F.max("count").alias("around")), ["group", "phrase"], "left"
        )
        .where(f"100 * coalesce(around, 0) < {nested_percent} * count")
        .select("*", "weakest.*")
        .select(
            "group", "phrase", "count", "left_count", "right_count", "n_words", "score"
        )
    )


def top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return each group's top ``k`` phrases, ranked (``place``) by score, count and UTF-8 order."""
    order = [desc("score"), desc("count"), "phrase"]
    return first_k_per_group(collocations, ["group"], order, k)


def _split_phrases(counts: DataFrame) -> DataFrame:
    """Explode each phrase into its two-way splits, with ``left`` and ``right`` join keys."""
    length = expr("1 + octet_length(phrase) - octet_length(replace(phrase, ' '))")
    return (
        counts.withColumn("length", length)
        .where("length > 1")
        .withColumn("cut", expr("explode(sequence(1, length - 1))"))
        .selectExpr(
            *("group", "phrase", "count", "cut"),
            "struct(group, substring_index(phrase, ' ', cut) AS phrase) AS left",
            "struct(group, substring_index(phrase, ' ', cut - length) AS phrase) AS right",
        )
    )


def _with_part_counts(splits: DataFrame, counts: Measured) -> DataFrame:
    lookup = replace(
        counts, frame=counts.frame.selectExpr("struct(group, phrase) AS key", "count")
    )
    left_lookup = lookup.pick(left="key", left_count="count")
    return join_lookups(
        splits,
        {"left": left_lookup, "right": lookup.pick(right="key", right_count="count")},
    )
