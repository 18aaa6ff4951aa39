"""Streaming top-k keyword rankings for titles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import DataStreamWriter

from fourmill.operators.text.keywords import (
    StopWords,
    count_terms,
    explode_keywords,
    rank_terms,
    tagged_keywords,
)
from fourmill.sources.store import Change, Dataset
from fourmill.streaming.sink import build_store_writer

GENRE_TOP_KEYWORDS = Dataset(
    "top_keywords", "genre string, place int, word string, occurrences bigint"
)
TRENDING_KEYWORDS = Dataset(
    "trending_keywords",
    "window_start timestamp, place int, word string, occurrences bigint",
)


def track_genre_keywords(
    movies: DataFrame, output_dir: str, stop_words: StopWords = None, k: int = 10
) -> DataStreamWriter:
    """Maintain each genre's ``k`` most frequent title keywords in ``GENRE_TOP_KEYWORDS``."""
    occurrences_df = tagged_keywords(movies, "title", "genres", "genre", stop_words)
    return _track_top_keywords(
        occurrences_df, "genre", GENRE_TOP_KEYWORDS, output_dir, k
    )


def track_trending_keywords(
    changes: DataFrame,
    output_dir: str,
    stop_words: StopWords = None,
    days: int = 7,
    k: int = 10,
) -> DataStreamWriter:
    """Maintain the top keywords of changed titles per sliding window in ``TRENDING_KEYWORDS``.

    A window starts at each UTC midnight. There is no watermark: each change is counted once and
    updates its windows no matter how late it arrives.
    """
    deduped_df = changes.where("NOT removed AND title IS NOT NULL").dropDuplicates(
        ["change_id"]
    )
    occurrences_df = (
        explode_keywords(deduped_df, "title", stop_words)
        .select("word", window("changed_at", f"{days} days", "1 day"))
        .selectExpr("word", "window.start AS window_start")
    )
    return _track_top_keywords(
        occurrences_df, "window_start", TRENDING_KEYWORDS, output_dir, k
    )


def _track_top_keywords(
    occurrences_df: DataFrame, group_col: str, dataset: Dataset, output_dir: str, k: int
) -> DataStreamWriter:
    def process_batch(txn: Change, updated_df: DataFrame) -> None:
        # Counts only increase, so the new top k come from the previous top k and the updated words.
        candidates_df = (
            updated_df.unionByName(txn.read(dataset).drop("place"))
            .groupBy(group_col, "word")
            .agg(expr("max(occurrences) AS occurrences"))
        )
        txn.replace(dataset, rank_terms(candidates_df, [group_col], k=k))

    return build_store_writer(
        count_terms(occurrences_df, [group_col]), output_dir, process_batch
    )
