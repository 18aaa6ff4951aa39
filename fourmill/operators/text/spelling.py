"""Find each word's closest more frequent word within two edits, without comparing all pairs.

Candidates are indexed by deletion pattern: the deleted positions and the remaining characters. All
candidates with the same pattern are the same number of edits from a word that matches it, so only
the most frequent is needed. A word can only match a pattern if deleting some of its own characters
gives the same remainder. The two are joined on that remainder, which has a bounded number of
patterns, and then compared.

Long words have too many patterns. However, two edits leave at least one third of a candidate
intact, so long words are joined on those segments and only the few matches are compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    expr,
    levenshtein,
    lit,
)

from fourmill.operators.skew import join_lookup, materialize_and_measure
from fourmill.settings import estimate_partitions
from fourmill.sources.scratch import checkpoint

MAX_EDIT_DISTANCE = 2
MAX_PATTERN_LENGTH = 30

_WORDS_PER_PARTITION = 2000

_CANDIDATE_STRUCT = "struct(-occurrences AS rarity, word AS suggestion)"


def suggest_spellings(counts: DataFrame) -> DataFrame:
    """Add ``suggestion, distance`` to ``word, occurrences`` rows of distinct words without spaces.

    A suggestion must have more occurrences, and a Levenshtein distance in code points of at most
    two and below half the word's length. Candidates are ranked by ascending distance, then
    descending frequency, then lexicographically.
    """
    counts = materialize_and_measure(counts.select("word", "occurrences"))
    # Spark would size partitions by the input words, which are far smaller than their patterns.
    num_partitions = estimate_partitions(
        counts.frame.sparkSession, counts.rows, _WORDS_PER_PARTITION
    )
    words = counts.frame.repartition(num_partitions, "word")
    # The least frequent words make up most of a vocabulary and can never be suggestions.
    min_occurrences = counts.frame.agg(F.min("occurrences")).first()[0]
    candidates = words.where(col("occurrences") > lit(min_occurrences))
    suggestions = _match_by_thirds(words)
    for distance in range(1, MAX_EDIT_DISTANCE + 1):
        queries = words.where(
            f"length(word) BETWEEN {2 * distance + 1} AND {MAX_PATTERN_LENGTH}"
        )
        if distance > 1:
            queries = queries.join(suggestions, "word", "left_anti").repartition(
                num_partitions, "word"
            )
        suggestions = checkpoint(
            suggestions.union(
                _match_by_deletion_patterns(
                    queries, candidates, distance, num_partitions
                )
            )
        )
    return counts.frame.join(suggestions, "word", "left")


def _match_by_deletion_patterns(
    queries: DataFrame, candidates: DataFrame, distance: int, width: int
) -> DataFrame:
    candidate_patterns = _generate_deletion_patterns(
        candidates.where(f"length(word) <= {MAX_PATTERN_LENGTH + distance}"), distance
    )
    most_frequent = candidate_patterns.repartition(width, "rest").groupBy(
        "rest", "blanks"
    )
    most_frequent = most_frequent.agg(expr(f"min({_CANDIDATE_STRUCT}) AS rival"))
    query_patterns = (
        _generate_deletion_patterns(queries, distance)
        .drop("blanks")
        .repartition(width, "rest")
    )
    # Force a sort-merge join: Spark sizes the patterns by their words and would broadcast them.
    return _select_best_suggestion(
        query_patterns.join(most_frequent.hint("merge"), "rest"), distance
    )


def _generate_deletion_patterns(words: DataFrame, max_deletions: int) -> DataFrame:
    """Generate every way to delete up to ``max_deletions`` characters from each word.

    ``blanks`` is a bitmask of the deleted positions, and ``rest`` holds the remaining characters.
    """
    patterns = words.selectExpr(
        "*", "word AS rest", "0L AS blanks", "length(word) + 1 AS at"
    )
    for _ in range(max_deletions):
        # Characters are deleted from right to left. Position 0 means no deletion.
        positions = "explode(sequence(0, greatest(at - 1, 0))) AS at"
        patterns = patterns.selectExpr(
            *words.columns, "rest", "blanks", positions
        ).selectExpr(
            *(
                *words.columns,
                "at",
                "left(rest, at - 1) || substr(rest, at + 1) AS rest",
            ),
            "blanks | shiftleft(1L, at) AS blanks",
        )
    return patterns.selectExpr(*words.columns, "rest", "blanks")


def _match_by_thirds(words: DataFrame) -> DataFrame:
    def explode_segments(df: DataFrame, max_offset: int) -> DataFrame:
        start, end = (
            f"({part}) * size DIV {MAX_EDIT_DISTANCE + 1}"
            for part in ("part", "part + 1")
        )
        segment = (
            f"substr(word, int(greatest({start} + shift, 0)) + 1, int({end} - {start}))"
        )
        return (
            df.selectExpr(
                "*", f"explode(sequence(-{max_offset}, {max_offset})) AS shift"
            )
            .selectExpr(
                "*", f"explode(sequence(-{max_offset}, {max_offset})) AS growth"
            )
            .selectExpr("*", "length(word) + growth AS size")
            .selectExpr("*", f"explode(sequence(0, {MAX_EDIT_DISTANCE})) AS part")
            .selectExpr(*df.columns, f"xxhash64(size, part, {segment}) AS piece")
        )

    query_segments = explode_segments(
        words.where(f"length(word) > {MAX_PATTERN_LENGTH}"), MAX_EDIT_DISTANCE
    ).distinct()
    candidate_segments = explode_segments(
        words.where(f"length(word) > {MAX_PATTERN_LENGTH - MAX_EDIT_DISTANCE}"), 0
    )
    pairs = join_lookup(
        query_segments,
        candidate_segments.selectExpr("piece", f"{_CANDIDATE_STRUCT} AS rival"),
        "piece",
    )
    return _select_best_suggestion(pairs, MAX_EDIT_DISTANCE)


def _select_best_suggestion(pairs: DataFrame, max_distance: int) -> DataFrame:
    more_frequent = pairs.where("-rival.rarity > occurrences")
    # levenshtein returns -1 above the threshold. Filtering on it would make Spark compute it twice.
    distance = array_remove(
        array(levenshtein("word", "rival.suggestion", max_distance)), -1
    )
    matches_by_word = more_frequent.withColumn("distance", explode(distance)).groupBy(
        "word"
    )
    best = matches_by_word.agg(expr("min(struct(distance, rival)) AS best"))
    return best.select("word", "best.rival.suggestion", "best.distance")
