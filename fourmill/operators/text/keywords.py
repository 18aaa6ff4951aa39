"""Keyword extraction and counting for tagged texts."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from fourmill.functions.fields import split_fields
from fourmill.functions.literals import not_in
from fourmill.functions.text import remove_stopwords, words
from fourmill.operators.ranking import collect_ranked, top_k_per_group
from fourmill.settings import INLINE_STOP_WORDS
from fourmill.sources.scratch import checkpoint

# A DataFrame with a ``word`` column, a collection of words, or None for Spark's default lists.
StopWords = DataFrame | Collection[str] | None

DEFAULT_STOP_LANGUAGES = ("english", "french")


def resolve_stop_words(
    spark: SparkSession, stop_words: StopWords
) -> frozenset[str] | DataFrame:
    """Return the stop words as a set, or as a DataFrame if the table is too large to inline."""
    if stop_words is None:
        from pyspark.ml.feature import StopWordsRemover

        default_lists = map(
            StopWordsRemover.loadDefaultStopWords, DEFAULT_STOP_LANGUAGES
        )
        return frozenset().union(*default_lists)
    if not isinstance(stop_words, DataFrame):
        return frozenset(stop_words)
    stop_words_df = stop_words.select("word").dropna()
    limit = INLINE_STOP_WORDS.of(spark)
    head = stop_words_df.take(limit + 1)
    return stop_words_df if len(head) > limit else frozenset(row.word for row in head)


def drop_stop_words(df: DataFrame, stop_words: StopWords) -> DataFrame:
    """Drop the rows whose ``word`` is a stop word."""
    stop_words = resolve_stop_words(df.sparkSession, stop_words)
    if isinstance(stop_words, DataFrame):
        return df.join(stop_words, "word", "left_anti").select(*df.columns)
    return df.where(not_in("word", stop_words))


def explode_keywords(
    df: DataFrame, text_col: str, stop_words: StopWords = None
) -> DataFrame:
    """Replace ``text_col`` with ``word``, producing one row per keyword occurrence."""
    return drop_stop_words(
        _replace_column(df, text_col, "word", explode(words(text_col))), stop_words
    )


def with_keywords(
    df: DataFrame, text_col: str, stop_words: StopWords = None
) -> DataFrame:
    """Replace ``text_col`` with a ``keywords`` array in text order (empty for null text)."""
    stop_words = resolve_stop_words(df.sparkSession, stop_words)
    tokenized = _replace_column(
        df, text_col, "keywords", words(coalesce(text_col, lit("")))
    )
    if not isinstance(stop_words, DataFrame):
        return tokenized.withColumn(
            "keywords", remove_stopwords("keywords", stop_words)
        )
    rows = checkpoint(tokenized.withColumn("_row", monotonically_increasing_id()))
    row_stop_words = (
        rows.selectExpr("_row", "explode(array_distinct(keywords)) AS word")
        .join(stop_words, "word", "left_semi")
        .groupBy("_row")
        .agg(collect_list("word").alias("_stopped"))
    )
    filtered_keywords = expr(
        "filter(keywords, w -> _stopped IS NULL OR NOT array_contains(_stopped, w))"
    )
    return (
        rows.join(row_stop_words, "_row", "left")
        .withColumn("keywords", filtered_keywords)
        .drop("_row", "_stopped")
    )


def explode_phrases(
    df: DataFrame, text_col: str, stop_words: StopWords = None
) -> DataFrame:
    """Replace ``text_col`` with ``phrase``, producing one row per space-joined keyword bigram."""
    return (
        with_keywords(df, text_col, stop_words)
        .selectExpr(
            "*", "posexplode(slice(keywords, 2, size(keywords))) AS (_before, _word)"
        )
        .withColumn("phrase", expr("concat(keywords[_before], ' ', _word)"))
        .drop("keywords", "_before", "_word")
    )


def explode_tags(
    df: DataFrame, tags_col: str, output_col: str = "tag", sep: str = "|"
) -> DataFrame:
    """Explode ``tags_col`` into one row per entry, keeping empty, padded and duplicate entries."""
    return _replace_column(
        df, tags_col, output_col, explode(split_fields(tags_col, sep))
    )


def tagged_keywords(
    df: DataFrame,
    text_col: str,
    tags_col: str,
    output_col: str = "tag",
    stop_words: StopWords = None,
) -> DataFrame:
    """Return one row per keyword occurrence and tag entry, tokenizing each text only once."""
    return explode_tags(
        explode_keywords(df, text_col, stop_words), tags_col, output_col
    )


def count_terms(
    df: DataFrame, group_cols: Sequence[str], term_col: str = "word"
) -> DataFrame:
    """Count the rows per group and term as ``occurrences``."""
    return df.groupBy(*group_cols, term_col).agg(count("*").alias("occurrences"))


def rank_terms(
    counts: DataFrame, group_cols: Sequence[str], term_col: str = "word", k: int = 10
) -> DataFrame:
    """Return each group's top ``k`` terms by ``occurrences``, with ties in code point order."""
    ranked = top_k_per_group(counts, group_cols, "occurrences", term_col, k)
    return ranked.select(*group_cols, "place", term_col, "occurrences")


def top_terms(
    df: DataFrame, group_cols: Sequence[str], term_col: str = "word", k: int = 10
) -> DataFrame:
    """Count the terms of each group and keep the ``k`` most frequent."""
    return rank_terms(count_terms(df, group_cols, term_col), group_cols, term_col, k)


def top_keywords(
    df: DataFrame,
    text_col: str,
    tags_col: str,
    k: int = 10,
    stop_words: StopWords = None,
) -> DataFrame:
    """Return ``tag, keywords`` with the top ``k`` keywords of each tag, most frequent first."""
    occurrences = tagged_keywords(
        df.select(text_col, tags_col), text_col, tags_col, stop_words=stop_words
    )
    return collect_ranked(
        top_terms(occurrences, ["tag"], k=k), ["tag"], "word", "keywords"
    )


def keyword_counts(
    df: DataFrame, text_col: str, tags_col: str, stop_words: StopWords = None
) -> DataFrame:
    """Return ``tag, word, occurrences, text_count`` for every co-occurring tag and keyword.

    Duplicates within a row are detected before the shuffle, so counting distinct texts costs no
    more than counting occurrences.
    """
    texts = df.select(text_col, tags_col).toDF("text", "tags")
    by_word = drop_stop_words(
        _explode_with_first_flag(texts, words("text"), "word"), stop_words
    )
    by_tag = _explode_with_first_flag(by_word, split_fields("tags", "|"), "tag")
    return by_tag.groupBy("tag", "word").agg(
        count("*").alias("occurrences"),
        expr("count_if(first_word AND first_tag)").alias("text_count"),
    )


def _replace_column(
    df: DataFrame, old_col: str, new_col: str, value: Column
) -> DataFrame:
    return df.select(
        *(name for name in df.columns if name not in (old_col, new_col)),
        value.alias(new_col),
    )


def _explode_with_first_flag(
    df: DataFrame, values: Column, output_col: str
) -> DataFrame:
    # posexplode_outer keeps Spark from inferring a filter that would evaluate ``values`` again.
    return (
        df.withColumn("_sorted", sort_array(values))
        .selectExpr("*", f"posexplode_outer(_sorted) AS (_pos, {output_col})")
        .where("_pos IS NOT NULL")
        .withColumn(
            f"first_{output_col}",
            expr(f"{output_col} IS DISTINCT FROM get(_sorted, _pos - 1)"),
        )
        .drop("_sorted", "_pos")
    )
