"""Compare every plan that can be expressed in SQL with its reference query."""

from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fourmill.cli import PLANS
from fourmill.plans import (
    files,
    files_sql,
    flowers,
    flowers_sql,
    links,
    links_sql,
    matrices,
    matrices_sql,
    titles,
    titles_sql,
)
from tests.support import assert_matches_sql, physical_plan

REFERENCE_SQL_BY_PLAN = {
    files.genre_keywords_job: files_sql.GENRE_KEYWORDS,
    files.reverse_links_job: files_sql.REVERSED_LINKS,
    files.classify_flowers_job: files_sql.FLOWER_SPECIES,
    files.frobenius_norm_job: files_sql.FROBENIUS_NORM,
    files.audit_input_lines: files_sql.LINE_AUDIT,
    files.load_movie_files: files_sql.LOADED_MOVIES,
    files.load_link_files: files_sql.LOADED_LINKS,
    files.load_flower_files: files_sql.LOADED_FLOWERS,
    files.load_matrix_files: files_sql.LOADED_CELLS,
    titles.title_keywords: titles_sql.TITLE_KEYWORDS,
    titles.genre_keyword_counts: titles_sql.GENRE_KEYWORD_COUNTS,
    titles.top_keywords: titles_sql.GENRE_KEYWORD_LISTS,
    titles.document_top_keywords: titles_sql.DOCUMENT_TOP_KEYWORDS,
    titles.genre_distinctive_keywords: titles_sql.DISTINCTIVE_KEYWORDS,
    titles.genre_top_phrases: titles_sql.GENRE_TOP_PHRASES,
    titles.decade_top_keywords: titles_sql.DECADE_TOP_KEYWORDS,
    titles.keyword_pairs: titles_sql.KEYWORD_PAIRS,
    titles.keyword_index: titles_sql.KEYWORD_INDEX,
    titles.keyword_spellings: titles_sql.KEYWORD_SPELLINGS,
    titles.search_titles_job: titles_sql.TITLE_MATCHES,
    titles.movie_history_job: titles_sql.MOVIE_HISTORY,
    titles.genre_overlap: titles_sql.GENRE_OVERLAP,
    titles.genre_similarity: titles_sql.GENRE_SIMILARITY,
    titles.knn_genre_from_title: titles_sql.GENRE_FROM_SIMILAR_TITLES,
    titles.merge_movie_changes: titles_sql.MERGED_CATALOGUE,
    titles.refresh_top_keywords: titles_sql.TOP_KEYWORDS_BY_BATCH,
    titles.stream_genre_keywords: titles_sql.GENRE_TOP_KEYWORDS,
    titles.stream_trending_keywords: titles_sql.TRENDING_KEYWORDS,
    links.reversed_edges: links_sql.REVERSED_EDGES,
    links.inlink_chunks: links_sql.INLINK_CHUNKS,
    links.page_degrees: links_sql.PAGE_DEGREES,
    links.degree_distribution: links_sql.DEGREE_DISTRIBUTION,
    links.top_linked_pages: links_sql.TOP_LINKED_PAGES,
    links.mutual_links: links_sql.MUTUAL_LINKS,
    links.link_matrix_norms: links_sql.LINK_MATRIX_NORMS,
    links.recrawl_inlink_changes: links_sql.RECRAWL_CHANGES,
    links.cocited_pages: links_sql.COCITED_PAGES,
    links.page_triangles: links_sql.PAGE_TRIANGLES,
    links.merge_link_deliveries: links_sql.MERGED_INLINKS,
    links.export_link_matrix_job: links_sql.LINK_MATRIX_ENTRIES,
    links.stream_inlink_counts: links_sql.INLINK_TOTALS,
    links.stream_daily_links: links_sql.DAILY_LINKS,
    flowers.feature_bounds: flowers_sql.FEATURE_BOUNDS,
    flowers.scale_features: flowers_sql.SCALED_FEATURES,
    flowers.nearest_neighbours: flowers_sql.NEAREST_NEIGHBOURS,
    flowers.knn_classify: flowers_sql.ELECTED_SPECIES,
    flowers.neighbour_votes: flowers_sql.NEIGHBOUR_VOTES,
    flowers.knn_weighted_vote: flowers_sql.SPECIES_PROBABILITIES,
    flowers.radius_vote: flowers_sql.RADIUS_VOTES,
    flowers.knn_choose_k: flowers_sql.CROSS_VALIDATION,
    flowers.knn_confusion: flowers_sql.CONFUSION,
    flowers.knn_outlier_scores: flowers_sql.OUTLIER_SCORES,
    flowers.knn_fill_features: flowers_sql.FILLED_FEATURES,
    flowers.stream_classify_flowers: flowers_sql.SPECIES_BY_LABELLED_BOUNDS,
    matrices.frobenius_norm: matrices_sql.FROBENIUS_NORMS,
    matrices.row_norms: matrices_sql.ROW_NORMS,
    matrices.matrix_norms: matrices_sql.MATRIX_NORMS,
    matrices.column_statistics: matrices_sql.COLUMN_STATISTICS,
    matrices.normalize_matrix: matrices_sql.NORMALIZED_CELLS,
    matrices.gram_matrix: matrices_sql.GRAM_MATRIX,
    matrices.column_correlations: matrices_sql.COLUMN_CORRELATIONS,
    matrices.merge_matrix_edits: matrices_sql.MATRIX_DRIFT,
    matrices.stream_frobenius_norm: matrices_sql.RUNNING_NORMS,
}


def assert_scalable_plan(df):
    """Assert that a final or materialized intermediate result uses no unscalable operators."""
    executed_plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in executed_plan
    return df


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, request, plan, tables):
    data_dir = request.getfixturevalue(tables)
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget
    with (
        mock.patch.object(
            DataFrame, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
        ),
        mock.patch.object(
            DataFrame, "write", property(lambda df: write(assert_scalable_plan(df)))
        ),
    ):
        result = assert_scalable_plan(plan(spark, data_dir))
    assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_PLAN[plan])


@pytest.mark.parametrize("plan", PLANS.values())
def test_plan_handles_empty_tables(spark, empty_tables, plan):
    result = plan(spark, empty_tables)
    if plan in REFERENCE_SQL_BY_PLAN:
        assert_matches_sql(result, empty_tables, REFERENCE_SQL_BY_PLAN[plan])
    else:
        assert result.collect() == []


def test_link_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    plan = physical_plan(links.page_degrees(spark, small_tables))
    assert "ReadSchema: struct<src:string,dst:string>" in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan


@pytest.mark.parametrize(
    "plan",
    [
        titles.top_keywords,
        titles.title_keywords,
        titles.genre_keyword_counts,
        titles.genre_top_phrases,
    ],
)
def test_titles_are_tokenized_once(spark, small_tables, plan):
    assert physical_plan(plan(spark, small_tables)).count("regexp_extract_all") == 1
