"""Incremental table updates: failure recovery, idempotency and batches in separate runs."""

import random
from datetime import datetime

import pytest

from fourmill.incremental import catalogue, inlinks
from fourmill.incremental.matrices import INVALID_EDITS, MATRICES, merge_edits
from fourmill.plans import links, links_sql, matrices, matrices_sql, titles, titles_sql
from fourmill.sources.store import Store
from fourmill.sources.tables import read_table
from tests.support import (
    Stop,
    assert_matches_sql,
    rows,
    snapshot_mtimes,
    stopping_at_commit,
    write_tables,
)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (titles.merge_movie_changes, titles_sql.MERGED_CATALOGUE),
        (titles.movie_history_job, titles_sql.MOVIE_HISTORY),
        (titles.refresh_top_keywords, titles_sql.TOP_KEYWORDS_BY_BATCH),
        (links.merge_link_deliveries, links_sql.MERGED_INLINKS),
        (matrices.merge_matrix_edits, matrices_sql.MATRIX_DRIFT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_merge_is_resumable_and_idempotent(spark, odd_tables, tmp_path, plan, sql):
    with stopping_at_commit(3), pytest.raises(Stop):
        plan(spark, odd_tables, str(tmp_path))
    assert Store(spark, tmp_path).version == 2
    plan(spark, odd_tables, str(tmp_path))
    mtimes_before = snapshot_mtimes(tmp_path)
    assert_matches_sql(plan(spark, odd_tables, str(tmp_path)), odd_tables, sql)
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_batch_writes_only_deltas(spark, odd_tables, tmp_path):
    movies, changes = (
        read_table(spark, odd_tables, name) for name in ("movies", "movie_changes")
    )
    store = Store(spark, tmp_path)
    catalogue.refresh_keywords(
        store, movies, changes.where("batch_no = 10"), stop_words=[]
    )
    assert rows(spark.read.parquet(store.folders(catalogue.COUNTS.name)[-1])) == [
        ("Drama", "moon", -1),
        ("Drama", "red", -1),
        ("New", "new", 1),
        ("New", "star", 1),
    ]
    assert spark.read.parquet(store.folders(catalogue.CATALOGUE.name)[-1]).count() == 2


def test_movie_history_handles_hot_key_with_late_arriving_changes(
    spark, tmp_path, tiny_limits
):
    rng = random.Random(1)
    changes = [
        (n, n % 4 // 3, rng.choice(["a", None]), None, rng.random() < 0.2)
        + (datetime(2025, 3, rng.randint(3, 9)), rng.randint(1, 2))
        for n in range(160)
    ]
    data_dir = write_tables(
        tmp_path, movies=[(0, "a", None)], movie_changes=changes + changes[:9]
    )
    assert_matches_sql(
        titles.movie_history_job(spark, data_dir), data_dir, titles_sql.MOVIE_HISTORY
    )


def test_links_with_null_endpoint_are_quarantined(spark, odd_tables, tmp_path):
    store = Store(spark, tmp_path)
    inlinks.merge_links(store, read_table(spark, odd_tables, "links"))
    rejected_sql = "FROM links WHERE src IS NULL OR dst IS NULL"
    assert_matches_sql(store.read(inlinks.REJECTED_LINKS), odd_tables, rejected_sql)


def test_matrix_edits_are_applied_incrementally(spark, odd_tables, tmp_path):
    matrix_df, edits_df = (
        read_table(spark, odd_tables, name) for name in ("matrix_rows", "matrix_edits")
    )
    store = Store(spark, tmp_path)
    for batch_no, expected_value in ((1, 6.0), (2, 8.0)):
        merge_edits(store, matrix_df, edits_df.where(f"batch_no = {batch_no}"))
        edited_df = (
            store.read(MATRICES).where("edited_cells > 0").select("row_id", "vals")
        )
        assert rows(edited_df) == [(0, [9.0, -4.0]), (3, [1.0, expected_value, 2.0])]
    assert rows(store.read(INVALID_EDITS).select("edit_id", "reason")) == [
        (4, "the value is not finite"),
        (5, "no such column"),
        (6, "no such column"),
        (7, "no such column"),
        (8, "no such row"),
        (11, "the value is not finite"),
    ]
