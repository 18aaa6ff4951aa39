"""Movie version history (SCD Type 2), maintained incrementally from a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fourmill.incremental.catalogue import CATALOGUE, build_initial_versions
from fourmill.incremental.deliveries import apply_new_batches
from fourmill.operators.lists import sorted_positions
from fourmill.sources.scratch import materialize, release
from fourmill.sources.store import Change, Dataset, Store

_VERSION = "revision, title, genres, change_id, valid_from, valid_to"


def _get_latest_revisions(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy("movie_id", "version_no").agg(
        expr(f"max(struct({_VERSION})) AS v")
    )
    return latest_df.select("movie_id", "version_no", "v.*")


# Retain no-op changes too: one may open a version once an older change arrives late.
LOG = Dataset("log", CATALOGUE.schema, lambda changes: changes.distinct())
HISTORY = Dataset(
    "history",
    "movie_id bigint, version_no int, title string, genres string, change_id bigint, "
    "valid_from timestamp, valid_to timestamp, revision int",
    _get_latest_revisions,
)


def update_history(store: Store, movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply new batches and return the history. ``movies`` is read only for the initial load.

    Changes are ordered by ``changed_at``, then ``change_id``. A delete closes the current version;
    an update with different values closes it and opens the next. Each batch rebuilds only the
    affected movies. A late-arriving change never reduces a movie's version count, so the rebuilt
    rows supersede all of its existing rows.
    """

    def apply_batch(change: Change, batch_df: DataFrame, _: int) -> None:
        existing_df = store.read(LOG, keys=batch_df.select("movie_id").distinct())
        change_log = materialize(
            existing_df.unionByName(batch_df.drop("batch_no")).distinct()
        )
        bounds = materialize(_find_version_bounds(change_log))
        versions = _build_versions(bounds).withColumn("revision", lit(store.version))
        change.add({LOG: batch_df.drop("batch_no"), HISTORY: versions})
        release(change_log, bounds)

    if not store.version:
        initial_cols = (
            "1 AS version_no",
            "changed_at valid_from",
            "changed_at valid_to",
            "0 AS revision",
        )
        with store.change() as change:
            change.replace(LOG, build_initial_versions(movies))
            change.replace(
                HISTORY, build_initial_versions(movies).selectExpr("*", *initial_cols)
            )
    apply_new_batches(store, changes, apply_batch)
    store.compact(HISTORY)
    return store.read(HISTORY).drop("revision")


def _find_version_bounds(change_log: DataFrame) -> DataFrame:
    """Return the changes that open or close a version, keyed by movie and ``starts``.

    A self-join on position finds each change's predecessor, which avoids processing all of a
    movie's changes in a single task.
    """
    change = "struct(changed_at, change_id, if(removed, NULL, struct(title, genres)) AS state)"
    indexed_df = sorted_positions(
        change_log.withColumn("change", expr(change)), "movie_id", "change"
    )
    previous_df = indexed_df.selectExpr(
        "movie_id", "position + 1 AS position", "change.state AS before"
    )
    return (
        indexed_df.join(previous_df, ["movie_id", "position"], "left")
        .where("change.state IS DISTINCT FROM before")
        .selectExpr("*", "explode(array(true, false)) AS starts")
        .where("if(starts, change.state, before) IS NOT NULL")
        .selectExpr("struct(movie_id, starts) AS key", "change")
    )


def _build_versions(bounds: DataFrame) -> DataFrame:
    """Build validity intervals by pairing each movie's n-th version start with its n-th end."""
    return (
        sorted_positions(bounds, "key", "change")
        .groupBy("key.movie_id", expr("int(position + 1) AS version_no"))
        .agg(
            expr("max(if(key.starts, change, NULL)) AS start"),
            expr("max(if(key.starts, NULL, change.changed_at)) AS valid_to"),
        )
        .selectExpr(
            "*", "start.state.*", "start.change_id", "start.changed_at AS valid_from"
        )
    )
