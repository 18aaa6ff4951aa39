"""Test that streaming queries recover when restarted after failing during a micro-batch."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fourmill.jobs.catalog import LoadMatrix
from fourmill.jobs.runner import MALFORMED, read_result
from fourmill.plans import flowers_sql, links_sql, matrices_sql, titles_sql
from fourmill.plans.links import stream_inlink_counts
from fourmill.sources.store import Store
from fourmill.sources.tables import SCHEMAS, read_table
from fourmill.streaming import files, keywords, links, norms, samples
from tests.support import (
    assert_matches_sql,
    run_duckdb_query,
    rows,
    stopping_at_commit,
    write_file,
)


@pytest.fixture(
    params=[False, True], ids=["stop before publishing", "stop after publishing"]
)
def run_with_restart(spark, odd_tables, tmp_path, request):
    """Stream a table to a job as three files, failing and restarting during the second batch."""

    def run(table_name, job, order="1"):
        source_table = run_duckdb_query(
            odd_tables, f"FROM {table_name} ORDER BY {order}"
        )
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "out")
        input_dir.mkdir()
        for batch_id in range(3):
            start, end = (
                len(source_table) * boundary // 3
                for boundary in (batch_id, batch_id + 1)
            )
            pq.write_table(source_table[start:end], input_dir / f"{batch_id}.parquet")
            os.utime(
                input_dir / f"{batch_id}.parquet", (1000 + batch_id, 1000 + batch_id)
            )

        def start():
            reader = spark.readStream.schema(SCHEMAS[table_name]).option(
                "maxFilesPerTrigger", 1
            )
            writer = job(reader.parquet(str(input_dir)), output_dir)
            writer.trigger(availableNow=True).start().awaitTermination()

        with (
            stopping_at_commit(2, published=request.param),
            pytest.raises(StreamingQueryException, match="Stop"),
        ):
            start()
        start()
        store = Store(spark, output_dir)
        assert store.version == 3
        return store

    return run


@pytest.fixture
def stop_words(spark, odd_tables):
    return read_table(spark, odd_tables, "stop_words")


def test_genre_keywords(run_with_restart, odd_tables, stop_words):
    store = run_with_restart(
        "movies",
        lambda df, output_dir: keywords.track_genre_keywords(
            df, output_dir, stop_words
        ),
    )
    assert_matches_sql(
        store.read(keywords.GENRE_TOP_KEYWORDS),
        odd_tables,
        titles_sql.GENRE_TOP_KEYWORDS,
    )


def test_trending_keywords_with_duplicate_change_across_batches(
    run_with_restart, odd_tables, stop_words
):
    store = run_with_restart(
        "movie_changes",
        lambda df, output_dir: keywords.track_trending_keywords(
            df, output_dir, stop_words
        ),
    )
    assert_matches_sql(
        store.read(keywords.TRENDING_KEYWORDS), odd_tables, titles_sql.TRENDING_KEYWORDS
    )


def test_inlink_totals(run_with_restart, odd_tables):
    store = run_with_restart("links", links.track_inlinks)
    assert_matches_sql(
        store.read(links.INLINK_TOTALS), odd_tables, links_sql.INLINK_TOTALS
    )


def test_daily_links_with_arbitrary_micro_batch_boundaries(
    run_with_restart, odd_tables
):
    store = run_with_restart("links", links.track_daily_links, order="batch_no")
    totals_df = store.read(links.DAILY_TOTALS)
    assert_matches_sql(totals_df, odd_tables, links_sql.DAILY_LINKS)
    late_sources = [
        row.src for row in store.read(links.LATE_LINKS).select("src").collect()
    ]
    assert len(late_sources) == sum(row.late_links for row in totals_df.collect())
    assert "late" in late_sources and "alone" not in late_sources


def test_predictions(spark, run_with_restart, odd_tables):
    columns = ("id", "features", "label")
    labelled_df = read_table(spark, odd_tables, "flowers").toDF(*columns)
    store = run_with_restart(
        "flowers",
        lambda df, output_dir: samples.classify_arrivals(
            df.toDF(*columns), output_dir, labelled_df, 4
        ),
    )
    predictions_df = store.read(samples.PREDICTIONS).toDF(
        "flower_id", "species", "votes"
    )
    assert_matches_sql(
        predictions_df, odd_tables, flowers_sql.SPECIES_BY_LABELLED_BOUNDS
    )
    assert store.read(samples.REJECTED_SAMPLES).count() == 8


def test_norms(run_with_restart, odd_tables):
    totals_df = run_with_restart("matrix_rows", norms.track_norms).read(norms.NORMS)
    assert_matches_sql(
        totals_df.drop("sum_squares"), odd_tables, matrices_sql.RUNNING_NORMS
    )


def test_replay_resumes_and_processes_each_row_exactly_once(
    spark, odd_tables, tmp_path
):
    with stopping_at_commit(2), pytest.raises(StreamingQueryException, match="Stop"):
        stream_inlink_counts(spark, odd_tables, str(tmp_path))
    for _ in range(2):
        totals_df = stream_inlink_counts(spark, odd_tables, str(tmp_path))
        assert_matches_sql(totals_df, odd_tables, links_sql.INLINK_TOTALS)


def test_stream_fails_when_output_is_ahead_of_checkpoint(spark, odd_tables, tmp_path):
    with Store(spark, tmp_path).change() as transaction:
        transaction.notes["last_batch"] = 5
    with pytest.raises(StreamingQueryException, match="older than its output"):
        stream_inlink_counts(spark, odd_tables, str(tmp_path))


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    # The malformed line is synthetic test data.
    for name, lines in (("a.txt", ["1 2"]), ("b.txt", ["n/a", "", "3"])):
        write_file(input_dir / name, lines)
        writer = files.load_new_files(spark, LoadMatrix(), str(input_dir), output_dir)
        writer.trigger(availableNow=True).start().awaitTermination()
    expected_cells = [("a.txt", 1, 1, 1.0), ("a.txt", 1, 2, 2.0), ("b.txt", 3, 1, 3.0)]
    assert rows(read_result(spark, LoadMatrix(), output_dir)) == expected_cells
    malformed_df = Store(spark, output_dir).read(MALFORMED)
    assert rows(malformed_df) == [("b.txt", "n/a", "a cell is not a number")]


def test_state_store_is_on_disk_with_changelog_checkpointing(
    spark, small_tables, tmp_path
):
    stream_inlink_counts(spark, small_tables, str(tmp_path))
    state_dir = tmp_path / "_checkpoint" / "state"
    assert list(state_dir.rglob("*.changelog")) and not list(state_dir.rglob("*.delta"))
