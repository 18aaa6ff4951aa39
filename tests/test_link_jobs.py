"""End-to-end tests for link suggestions and the matrix export, from crawl to stored output."""

import zlib
from collections import defaultdict
from pathlib import Path

import pytest

from fourmill.incremental.link_matrix import EXPORT, PAGES
from fourmill.plans import links, links_sql
from fourmill.settings import configured
from fourmill.sources.store import Store
from tests.support import (
    Stop,
    assert_matches_sql,
    rows,
    snapshot_mtimes,
    stopping_at_commit,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def assert_complete_suggestions(actual, edges):
    """Assert that each source page gets ten distinct new targets, or all of them if fewer exist."""
    pages = {endpoint for edge in edges for endpoint in edge}
    excluded = defaultdict(set)
    suggestions = {}
    for src, dst in edges:
        excluded[src] |= {src, dst}
    for page, rank, suggested, *_ in actual:
        suggestions.setdefault(page, []).append(suggested)
        assert (
            rank == len(suggestions[page])
            and suggested in pages
            and suggested not in excluded[page]
        )
    expected_counts = {
        page: min(10, len(pages) - len(targets)) for page, targets in excluded.items()
    }
    assert {
        page: len(set(suggestions.get(page, ()))) for page in excluded
    } == expected_counts
    assert len(actual) == sum(expected_counts.values())


def test_export_resumes_with_stable_page_ids_and_is_sorted_across_files(
    spark, tmp_path
):
    edges = [(str(n % 97 + n // 9), f"0{n * n % 41}"[n % 2 :]) for n in range(800)]
    link_rows = [
        (*edge, None, 1 + n // 500) for n, edge in enumerate(edges + edges[:50])
    ]
    data_dir = write_tables(tmp_path / "in", links=link_rows)
    output_dir = tmp_path / "out"
    with configured(spark, NO_COALESCE_CONF):
        with pytest.raises(Stop), stopping_at_commit(2):
            links.export_link_matrix_job(spark, data_dir, str(output_dir))
        initial_pages = set(rows(Store(spark, output_dir).read(PAGES)))
        result = links.export_link_matrix_job(spark, data_dir, str(output_dir))
    assert_matches_sql(result, data_dir, links_sql.LINK_MATRIX_ENTRIES)
    assert initial_pages and initial_pages < set(
        rows(Store(spark, output_dir).read(PAGES))
    )
    part_files = sorted(Path(*Store(spark, output_dir).folders(EXPORT)).glob("part-*"))
    lines = [line for file in part_files for line in file.read_text().splitlines()]
    assert len(part_files) > 2 and lines == [
        f"{r} {c} {n}" for _, r, c, *_, n in rows(result)
    ]
    mtimes_before = snapshot_mtimes(output_dir)
    assert rows(links.export_link_matrix_job(spark, data_dir, str(output_dir))) == rows(
        result
    )
    assert snapshot_mtimes(output_dir) == mtimes_before
