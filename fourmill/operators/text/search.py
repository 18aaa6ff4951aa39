"""Exact batch BM25 search over a table of queries.

Joining queries to the index by word would produce every pair that shares a common word. When both
sides have few common words, only the top k texts per subset of those words are kept, since no
others can reach the top k through that subset. Rare words, long queries and long texts use
``best_first_search``, with an upper bound on the score of each block of postings.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ln

from fourmill.operators.ranking import first_k_per_group
from fourmill.operators.skew import join_lookup, join_lookups, materialize_and_measure
from fourmill.operators.text.best_first import (
    WORD_BIT_EXPRS,
    Scoring,
    best_first_search,
    bitmap_exprs,
    bitmap_difference_sql,
)
from fourmill.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    release,
)

INDEX_SCHEMA = "word string, id bigint, impact double, rarity double, common boolean"

# Standard BM25 parameters: term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75

_SCORE_DECIMALS = 6
_MAX_WORDS_FOR_SUBSETS = 8

# A text's impacts are quantized (rounding down) to this many bits, with one word bitmap per bit.
_IMPACT_BITS = 3

# Every non-empty subset of ``terms``, as a space-delimited key and the sum of its impacts.
_SUBSETS_SQL = """inline(slice(
    aggregate(terms, array(struct('' AS subset, 0D AS score)), (found, term) ->
        found || transform(found, s ->
            struct(s.subset || ' ' || term.word AS subset, s.score + term.impact AS score))),
    2, shiftleft(1, size(terms))))"""


def build_index(texts: DataFrame, max_rare_doc_freq: int = 100) -> DataFrame:
    """Build an inverted index from ``id, keywords``, with one row per text and distinct word.

    ``impact`` is the word's contribution to the text's BM25 score. Words in more than
    ``max_rare_doc_freq`` texts are flagged ``common``, which affects the plan but not the results.
    """
    texts, corpus_stats = checkpoint_with_metrics(
        texts.selectExpr("id", "keywords", "size(keywords) AS length").where(
            "length > 0"
        ),
        texts=count("*"),
        mean=expr("coalesce(avg(length), 1)"),
    )
    postings = texts.selectExpr("id", "length", "explode(keywords) AS word")
    postings = checkpoint(postings.groupBy(postings.columns).agg(count("*").alias("f")))
    frequencies = postings.groupBy("word").agg(count("*").alias("n"))
    tf, doc_freq = col("f"), col("n")
    idf = ln(1 + (corpus_stats["texts"] - doc_freq + 0.5) / (doc_freq + 0.5))
    impact = (
        idf
        * (_K1 + 1)
        * tf
        / (tf + _K1 * (1 - _B + _B * col("length") / corpus_stats["mean"]))
    )
    return join_lookup(postings, frequencies, "word").select(
        *("word", "id", impact.alias("impact")),
        *(idf.alias("rarity"), (doc_freq > max_rare_doc_freq).alias("common")),
    )


def best_matches(
    queries: DataFrame, index: DataFrame, k: int = 10, work: Counter | None = None
) -> DataFrame:
    """Return ``query, place, id, score`` for the top ``k`` texts per unique ``query, keywords``.

    Scores are compared to six decimals, with ties broken by ascending id. See
    ``best_first_search`` for ``work``.
    """
    work = Counter() if work is None else work
    query_words = queries.selectExpr(
        "query", "explode(array_distinct(keywords)) AS word", "0D AS impact"
    )
    vocabulary = index.select("word", "rarity", "common").distinct()
    query_words = checkpoint(join_lookup(query_words, vocabulary, "word"))
    query_terms = _collect_common_terms(query_words, "query")
    text_terms = _collect_common_terms(index, "id")
    scoring = _build_scoring(queries, index)
    postings = _build_postings(index, text_terms, k)
    subset_matches = materialize_and_measure(
        _top_matches_by_subset(query_terms, text_terms, k), materialize
    )
    work.update(scored=subset_matches.rows)
    top_k = best_first_search(
        subset_matches.frame,
        _select_posting_lists(query_words),
        postings,
        scoring,
        k,
        work,
    )
    release(subset_matches.frame)
    return top_k.select("query", "place", "id", "score")


def _collect_terms(postings: DataFrame, key: str) -> DataFrame:
    return postings.groupBy(key).agg(
        expr("sort_array(collect_list(struct(word, impact))) terms")
    )


def _collect_common_terms(postings: DataFrame, key: str) -> DataFrame:
    return checkpoint(_collect_terms(postings.where("common"), key))


def _is_long_sql(key: str) -> str:
    return f"count_if(common) OVER (PARTITION BY {key}) > {_MAX_WORDS_FOR_SUBSETS} AS is_long"


def _suffix_window_sql(key: str) -> str:
    """Return a window spec covering a word and all more frequent words in its query or text."""
    return f"PARTITION BY {key} ORDER BY common DESC, rarity, word ROWS UNBOUNDED PRECEDING"


def _top_matches_by_subset(
    query_terms: DataFrame, text_terms: DataFrame, k: int
) -> DataFrame:
    """Return ``query, id, score`` from common words only, avoiding per-pair word lookups.

    A text that reaches the top k on common words alone also ranks in the top k for its full shared
    subset, so its score is exact. Other scores are underestimates and are replaced if a rare word
    puts the text in the top k.
    """
    is_short = f"size(terms) <= {_MAX_WORDS_FOR_SUBSETS}"
    query_subsets = (
        query_terms.where(is_short).selectExpr("query", _SUBSETS_SQL).drop("score")
    )
    text_subsets = text_terms.where(is_short).selectExpr("id", _SUBSETS_SQL)
    matched = join_lookup(
        text_subsets, query_subsets.select("subset").distinct(), "subset", "left_semi"
    )
    top_per_subset = first_k_per_group(
        matched, ["subset"], [F.round("score", _SCORE_DECIMALS).desc(), "id"], k
    )
    pairs = join_lookup(
        query_subsets, top_per_subset.select("subset", "id", "score"), "subset"
    )
    return (
        pairs.repartition("query")
        .groupBy("query", "id")
        .agg(F.max("score").alias("score"))
    )


def _select_posting_lists(query_words: DataFrame) -> DataFrame:
    """Select each word's long-text list, and its short-text list unless subsets cover it."""
    window = _suffix_window_sql("query")
    remaining_idf = f"sum(rarity) OVER ({window}) - rarity AS later_rarity"
    with_bits = query_words.selectExpr("*", *WORD_BIT_EXPRS)
    with_bitmaps = with_bits.selectExpr(
        "*", _is_long_sql("query"), remaining_idf, *bitmap_exprs("asked", window)
    )
    lists_sql = (
        "explode(slice(array(word || ' true', word || ' false'), 1, if(settled, 1, 2)))"
    )
    return (
        with_bitmaps.withColumn("settled", expr("common AND NOT is_long"))
        .withColumn("list", expr(lists_sql))
        .drop("word", "impact", "rarity", "common", "is_long", "settled", "lane", "bit")
    )


def _build_postings(index: DataFrame, common_terms: DataFrame, k: int) -> DataFrame:
    """Build postings with each text's suffix impact sum (``rest``) and max impact/IDF (``boost``).

    Among texts with identical common terms, only the first k can rank on those terms alone.
    """
    window = _suffix_window_sql("id")
    over_text = "OVER (PARTITION BY id)"
    bits = (
        f"bit * getbit(int(impact / unit), {n}) AS bit{n}" for n in range(_IMPACT_BITS)
    )
    bit_planes = (
        lane
        for n in range(_IMPACT_BITS)
        for lane in bitmap_exprs(f"plane{n}", window, f"bit{n}")
    )
    first_k_ids = first_k_per_group(common_terms, ["terms"], ["id"], k).selectExpr(
        "id", "true AS leads"
    )
    return (
        index.selectExpr(
            *(
                "*",
                *WORD_BIT_EXPRS,
                _is_long_sql("id"),
                f"max(impact / rarity) {over_text} AS boost",
            ),
            f"max(impact) {over_text} / {2**_IMPACT_BITS - 0.5}D AS unit",
        )
        .selectExpr("*", *bits)
        .selectExpr(
            *("id", "word", "common", "is_long", "impact", "boost", "unit"),
            *(f"sum(impact) OVER ({window}) AS rest", *bit_planes),
        )
        .join(first_k_ids, "id", "left")
        .where("leads OR NOT common")
        .withColumn("list", expr("word || ' ' || is_long"))
        .withColumn(
            "level", expr("if(common, floor(8 * ln(rest)) || floor(2 * ln(boost)), '')")
        )
        .drop("word", "common", "is_long", "leads")
    )


def _build_scoring(queries: DataFrame, index: DataFrame) -> Scoring:
    """Build BM25 scoring, bounded by the text's remaining impact and the query's remaining IDF."""
    # Join the narrower lookup first, since its columns pass through the second join's shuffle.
    lookups = {
        "query": materialize_and_measure(queries),
        "id": materialize_and_measure(_collect_terms(index, "id")),
    }
    score_sql = """aggregate(filter(terms, term -> array_contains(keywords, term.word)),
        0D, (total, term) -> total + term.impact) AS score"""
    unmatched_units = " + ".join(
        f"{2**n} * {bitmap_difference_sql(f'plane{n}', 'asked')}"
        for n in range(_IMPACT_BITS)
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        pruned_lookups = lookups | {"id": lookups["id"].needed_by(pairs, "id")}
        return join_lookups(pairs, pruned_lookups).selectExpr("query", "id", score_sql)

    return Scoring(
        score=score_pairs,
        pair_bound=f"least(rest - unit * ({unmatched_units}), impact + boost * later_rarity)",
        block_bound="least(top_rest, top_impact + top_boost * later_rarity)",
        summary=[f"max({name}) AS top_{name}" for name in ("rest", "impact", "boost")],
        digits=_SCORE_DECIMALS,
    )
