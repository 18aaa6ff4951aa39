"""Incremental updates to the movie catalogue and its keyword counts from a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fourmill.incremental.deliveries import apply_new_batches
from fourmill.operators.text.keywords import (
    StopWords,
    rank_terms,
    resolve_stop_words,
    tagged_keywords,
)
from fourmill.sources.store import Change, Dataset, Store

_VERSION = "struct(changed_at, change_id, removed, title, genres)"


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    # A movie's initial row has a null timestamp, which sorts first, so any change supersedes it.
    latest_df = versions.groupBy("movie_id").agg(expr(f"max({_VERSION}) AS version"))
    return latest_df.select("movie_id", "version.*")


def _sum_keyword_counts(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy("genre", "word").agg(
        expr("sum(occurrences) AS occurrences")
    )
    return totals_df.where("occurrences != 0")


# A deleted movie keeps a tombstone row so that a late-arriving older change cannot restore it.
CATALOGUE = Dataset(
    "catalogue",
    "movie_id bigint, title string, genres string, removed boolean, change_id bigint, "
    "changed_at timestamp",
    _get_latest_versions,
)
COUNTS = Dataset(
    "keyword_counts",
    "genre string, word string, occurrences bigint",
    _sum_keyword_counts,
)
RANKINGS = Dataset(
    "top_keywords",
    "batch_no int, genre string, place int, word string, occurrences bigint",
)


def merge_changes(store: Store, movies: DataFrame, changes: DataFrame) -> None:
    """Merge new changes into the stored catalogue. ``movies`` is read only for the initial load.

    For each movie, the latest change by ``changed_at``, then ``change_id``, takes precedence
    regardless of batch order. Each batch writes only the affected movies, and the full catalogue
    is compacted only after enough updates have accumulated.
    """
    if CATALOGUE.name not in store.parts:
        with store.change() as change:
            change.replace(CATALOGUE, build_initial_versions(movies))
    apply_new_batches(
        store, changes, lambda change, batch_df, _: change.add({CATALOGUE: batch_df})
    )
    store.compact(CATALOGUE)


def read_current_movies(store: Store) -> DataFrame:
    """Return non-deleted movies with the id and timestamp of their latest change."""
    active_df = store.read(CATALOGUE).where("NOT removed")
    return active_df.select("movie_id", "title", "genres", "change_id", "changed_at")


def refresh_keywords(
    store: Store,
    movies: DataFrame,
    changes: DataFrame,
    stop_words: StopWords = None,
    k: int = 10,
) -> None:
    """Merge changes as in ``merge_changes`` and snapshot each genre's top keywords per batch.

    Only movies changed by a batch are tokenized: keywords from their old titles are subtracted
    from the stored counts, and keywords from their new titles are added.
    """
    stop_words = resolve_stop_words(store.spark, stop_words)

    def extract_keywords(titles: DataFrame) -> DataFrame:
        return tagged_keywords(titles, "title", "genres", "genre", stop_words)

    def apply_batch(change: Change, batch_df: DataFrame, batch_no: int) -> None:
        change.add(
            {
                CATALOGUE: batch_df,
                COUNTS: extract_keywords(_compute_title_deltas(store, batch_df)),
            }
        )
        ranked_df = rank_terms(change.read(COUNTS), ["genre"], k=k)
        change.add({RANKINGS: ranked_df.withColumn("batch_no", lit(batch_no))})

    if not store.version:
        with store.change() as change:
            change.replace(CATALOGUE, build_initial_versions(movies))
            change.add(
                {COUNTS: extract_keywords(movies.withColumn("occurrences", lit(1)))}
            )
    elif COUNTS.name not in store.parts:
        raise ValueError(f"{store.path} was started without keyword counts")
    apply_new_batches(store, changes, apply_batch)


def build_initial_versions(movies: DataFrame) -> DataFrame:
    """Convert movies to change records whose null id and timestamp sort before all others."""
    return movies.selectExpr(
        "*",
        "false AS removed",
        "bigint(NULL) AS change_id",
        "timestamp(NULL) AS changed_at",
    )


def _compute_title_deltas(store: Store, batch_df: DataFrame) -> DataFrame:
    """Return the versions a batch supersedes (``occurrences`` -1) and introduces (+1)."""
    existing_df = store.read(CATALOGUE, keys=batch_df.select("movie_id").distinct())
    return (
        existing_df.selectExpr("movie_id", f"{_VERSION} AS version", "true AS stored")
        .union(batch_df.selectExpr("movie_id", _VERSION, "false"))
        .groupBy("movie_id")
        .agg(expr("max(if(stored, version, NULL)) AS old"), expr("max(version) AS new"))
        .where("old IS DISTINCT FROM new")
        .selectExpr("explode(map(-1L, old, 1L, new)) AS (occurrences, version)")
        .where("NOT version.removed")
        .select("version.title", "version.genres", "occurrences")
    )
