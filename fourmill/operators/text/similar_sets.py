"""Exact nearest neighbours of word sets by Jaccard similarity.

Joining sets by word would produce every pair that shares a common word. The lossless pruning rules
below avoid that. They rely on a smaller candidate being more similar for the same overlap.

- Short sets are joined on their subsets. Of the candidates that contain a subset, only the k
  smallest can be neighbours through it, however common its words are.
- Long sets have too many subsets and use ``best_first_search``. The overlap of two sets is at most
  the shorter of their suffixes from the first shared word. Only a query's rare prefix is therefore
  looked up, and its candidates are filtered by size and position.
- Among candidates with identical common words, only the k smallest are indexed under those words.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fourmill.operators.ranking import first_k_per_group
from fourmill.operators.skew import (
    Measured,
    join_lookup,
    join_lookups,
    materialize_and_measure,
)
from fourmill.operators.text.best_first import (
    SHARD_SIZE,
    WORD_BIT_EXPRS,
    Scoring,
    best_first_search,
    bitmap_exprs,
    bitmap_difference_sql,
)
from fourmill.operators.voting import count_votes, majority_vote
from fourmill.settings import MEMBERS_PER_BLOCK, estimate_partitions
from fourmill.sources.scratch import checkpoint

MAX_SHORT_SET_SIZE = 8

_MIN_SETS_PER_PARTITION = 5000

# Every non-empty subset of ``words``, encoded as a string with a space before each word.
_SUBSETS_SQL = """explode(slice(
    aggregate(words, array(''), (found, word) ->
        concat(found, transform(found, subset -> concat(subset, ' ', word)))),
    2, shiftleft(1, size(words)))) AS subset"""


def most_similar_sets(
    queries: DataFrame, candidates: DataFrame, k: int = 15, work: Counter | None = None
) -> DataFrame:
    """Return ``query_id, neighbour_id, similarity, place`` for each query's top ``k`` candidates.

    Both inputs have a unique ``id`` and ``words``, a sorted array of distinct words without
    spaces. Neighbours share at least one word, and ties are broken by ascending id. See
    ``best_first_search`` for ``work``.
    """
    queries = materialize_and_measure(queries.select("id", "words"))
    candidates = materialize_and_measure(
        first_k_per_group(candidates, ["words"], ["id"], k).select("id", "words")
    )
    word_counts = materialize_and_measure(
        candidates.frame.selectExpr("explode(words) AS word").groupBy("word").count()
    )
    top_k = best_first_search(
        _score_short_sets(queries, candidates, k),
        _select_posting_lists(queries.frame, word_counts),
        _build_postings(candidates.frame, word_counts, k),
        _build_scoring(queries, candidates),
        k,
        work,
    )
    return top_k.selectExpr(
        "query query_id", "id neighbour_id", "score similarity", "place"
    )


def _jaccard_sql(overlap: str, candidate_size: str = "own_length") -> str:
    return f"{overlap} / (asked_length + greatest({candidate_size}, {overlap}) - {overlap})"


def _score_short_sets(queries: Measured, candidates: Measured, k: int) -> DataFrame:
    def explode_subsets(sets: Measured, *columns: str) -> DataFrame:
        # Spark would size partitions by the input sets, which are far smaller than their subsets.
        num_partitions = estimate_partitions(
            sets.frame.sparkSession, sets.rows, _MIN_SETS_PER_PARTITION
        )
        short_sets = sets.frame.where(f"size(words) <= {MAX_SHORT_SET_SIZE}")
        return short_sets.repartition(num_partitions, "id").selectExpr(
            *columns, _SUBSETS_SQL
        )

    query_subsets = explode_subsets(
        queries, "id AS query", "size(words) AS asked_length"
    )
    candidate_subsets = explode_subsets(candidates, "id", "size(words) AS own_length")
    matched = join_lookup(
        candidate_subsets,
        query_subsets.select("subset").distinct(),
        "subset",
        "left_semi",
    )
    smallest = first_k_per_group(matched, ["subset"], ["own_length", "id"], k)
    # A candidate kept for a subset is also kept for every superset that it contains, so the
    # largest subset on which a pair joins is its full intersection.
    overlap = "(length(subset) - length(replace(subset, ' ', '')))"
    pairs = join_lookup(query_subsets, smallest.drop("place"), "subset")
    return pairs.selectExpr("query", "id", f"{_jaccard_sql(overlap)} AS score")


def _explode_by_rarity(
    sets: DataFrame, word_counts: Measured, prefix: str
) -> DataFrame:
    """Explode sets into words found in any candidate, each with its suffix size and bitmap."""
    window = "PARTITION BY id ORDER BY count DESC, word ROWS UNBOUNDED PRECEDING"
    words = sets.selectExpr(
        "id", f"size(words) AS {prefix}_length", "explode(words) AS word"
    )
    suffix_size = f"count(*) OVER ({window}) AS {prefix}_rest"
    with_bits = join_lookup(words, word_counts, "word").selectExpr("*", *WORD_BIT_EXPRS)
    return with_bits.selectExpr("*", suffix_size, *bitmap_exprs(prefix, window)).drop(
        "lane", "bit"
    )


def _select_posting_lists(queries: DataFrame, word_counts: Measured) -> DataFrame:
    """Select each word's long-set posting list, plus its short-set list for long queries."""
    list_keys = "array(word || ' true', word || ' false')"
    lists_sql = (
        f"explode(slice({list_keys}, 1, if(asked_length > {MAX_SHORT_SET_SIZE}, 2, 1)))"
    )
    words = _explode_by_rarity(queries, word_counts, "asked").withColumnRenamed(
        "id", "query"
    )
    return words.withColumn("list", expr(lists_sql)).drop("word", "count")


def _build_postings(candidates: DataFrame, word_counts: Measured, k: int) -> DataFrame:
    words = checkpoint(_explode_by_rarity(candidates, word_counts, "own"))
    is_common = f"count > {MEMBERS_PER_BLOCK.of(candidates.sparkSession)}"
    common_words = words.where(is_common).groupBy("id", "own_length")
    common_words = common_words.agg(expr("sort_array(collect_list(word)) AS mask"))
    smallest = first_k_per_group(common_words, ["mask"], ["own_length", "id"], k)
    level = "floor(3 * ln(own_length)) || ' ' || floor(5 * ln(own_rest))"
    return (
        words.join(smallest.selectExpr("id", "true AS leads"), "id", "left")
        .where(f"leads OR NOT {is_common}")
        .withColumn("list", expr(f"word || ' ' || (own_length > {MAX_SHORT_SET_SIZE})"))
        .withColumn("level", expr(f"if(count > {SHARD_SIZE}, {level}, '')"))
        .drop("word", "count", "leads")
    )


def _build_scoring(queries: Measured, candidates: Measured) -> Scoring:
    lookups = {"id": candidates, "query": queries.pick(query="id", asked="words")}

    def score_pairs(pairs: DataFrame) -> DataFrame:
        sizes = ("size(asked) AS asked_length", "size(words) AS own_length")
        overlap = "size(array_intersect(words, asked)) AS shared"
        with_overlap = join_lookups(pairs, lookups).selectExpr(
            "query", "id", *sizes, overlap
        )
        return with_overlap.selectExpr(
            "query", "id", f"{_jaccard_sql('shared')} AS score"
        )

    candidate_bound, query_bound = (
        f"{a}_rest - {bitmap_difference_sql(a, b)}"
        for a, b in [("own", "asked"), ("asked", "own")]
    )
    return Scoring(
        score=score_pairs,
        pair_bound=_jaccard_sql(f"least({candidate_bound}, {query_bound})"),
        block_bound=_jaccard_sql("least(longest_rest, asked_rest)", "least_length"),
        summary=["max(own_rest) AS longest_rest", "min(own_length) AS least_length"],
    )


def suggest_labels(texts: DataFrame, k: int = 15) -> DataFrame:
    """Return ``id, label, votes, neighbour_count`` for each text whose ``labels`` array is empty.

    ``texts`` has ``id``, ``keywords`` and ``labels``. Each of the ``k`` labelled texts with the
    most similar keywords votes once for each of its labels. Duplicate keyword sets are searched
    only once.
    """
    texts = checkpoint(
        texts.selectExpr(
            "id", "sort_array(array_distinct(keywords)) AS words", "labels"
        )
    )
    unlabelled = texts.where("size(labels) = 0")
    labelled = texts.where("size(labels) > 0")
    queries = unlabelled.groupBy("words").agg(F.min("id").alias("id"))
    neighbours = checkpoint(most_similar_sets(queries, labelled.drop("labels"), k))
    neighbour_labels = join_lookup(
        neighbours, labelled.selectExpr("id AS neighbour_id", "labels"), "neighbour_id"
    ).selectExpr("query_id", "explode(labels) AS label")
    predictions = (
        majority_vote(
            count_votes(neighbour_labels, ["query_id"], "label"), ["query_id"], "label"
        )
        .join(neighbours.groupBy("query_id").count(), "query_id")
        .join(queries.withColumnRenamed("id", "query_id"), "query_id")
        .select("words", "label", "votes", "count")
    )
    return join_lookup(unlabelled, predictions, "words", "left").selectExpr(
        "id",
        "label",
        "int(coalesce(votes, 0)) AS votes",
        "int(coalesce(count, 0)) AS neighbour_count",
    )
