"""Graph analytics on the crawled links in the ``links`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, expr

from fourmill.incremental.inlinks import REJECTED_LINKS, INLINKS, merge_links
from fourmill.incremental.link_matrix import export_link_matrix, read_link_matrix
from fourmill.operators.graph import (
    centrality,
    cores,
    cycles,
    degrees,
    factors,
    islands,
    neighbourhoods,
    reverse,
    search,
    sketches,
    suggestions,
)
from fourmill.plans.outputs import open_output_store, output_path, publish_tables
from fourmill.sources.scratch import materialize, release
from fourmill.sources.store import Dataset
from fourmill.sources.tables import SCHEMAS, read_table, create_local_df
from fourmill.streaming import links as streams
from fourmill.streaming.replay import replay

REVERSED_EDGES = Dataset("reversed_edges", SCHEMAS["links"])
SOURCE_SKETCHES = Dataset(
    "source_sketches", "dst string, batch_no int, link_count bigint, sketch binary"
)
SUGGESTIONS = Dataset(
    "suggestions", "page string, place int, suggested_page string, hit boolean"
)
SUGGESTION_REPORT = Dataset("report", "held_out_edges bigint, hits bigint")


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "links")


def reversed_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one reversed edge per link and quarantine links with a missing endpoint."""
    links = _read_links(spark, data_dir)
    tables = {
        REVERSED_EDGES: reverse.reverse_edges(reverse.filter_valid_links(links)),
        REJECTED_LINKS: reverse.filter_invalid_links(links),
    }
    return publish_tables(open_output_store(spark, output_dir), tables).read(
        REVERSED_EDGES
    )


def inlink_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's sorted in-link list in numbered chunks of 1,000."""
    return reverse.reverse_graph(
        _read_links(spark, data_dir), chunk_size=1000
    ).selectExpr(
        "dst",
        "chunk_no",
        "array_join(sources, ' ') AS sources",
        "size(sources) AS source_count",
    )


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's links and neighbours in both directions, to find orphans and dead ends."""
    return degrees.page_degrees(_read_links(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by in-degree and by out-degree."""
    return degrees.degree_distribution(_read_links(spark, data_dir))


def top_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pages by distinct source count, excluding self-links."""
    return degrees.most_linked(_read_links(spark, data_dir), 100)


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of pages that link to each other, with the link count in each direction."""
    return degrees.mutual_links(_read_links(spark, data_dir))


def link_matrix_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparse adjacency matrix's Frobenius norm and distance from its transpose."""
    return degrees.adjacency_norms(_read_links(spark, data_dir))


def recrawl_inlink_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's added, removed and unchanged in-links after its sources are recrawled."""
    return degrees.recrawl_changes(_read_links(spark, data_dir))


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 pages most frequently co-cited with each page."""
    return neighbourhoods.cocited_pages(_read_links(spark, data_dir))


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and clustering coefficient."""
    return neighbourhoods.triangle_counts(_read_links(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect page communities using 10 iterations of weighted label propagation."""
    return neighbourhoods.communities(_read_links(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank using 20 iterations."""
    return centrality.page_rank(_read_links(spark, data_dir))


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's HITS authority and hub scores using 10 iterations."""
    return centrality.hubs_and_authorities(_read_links(spark, data_dir))


def page_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number in the graph's k-core decomposition."""
    return cores.core_numbers(_read_links(spark, data_dir))


def link_matrix_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorize the adjacency matrix into 10 source and 10 target latent factors per page."""
    return factors.link_factors(_read_links(spark, data_dir))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page to its weakly connected component."""
    return islands.weak_components(_read_links(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the link graph."""
    return cycles.strong_components(_read_links(spark, data_dir))


def link_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by bow-tie region: core, in, out, or no path to or from the core."""
    return cycles.bow_tie_regions(_read_links(spark, data_dir))


def hops_to_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's shortest-path distance and next hop to the most linked page."""
    return search.routes_to_top_page(_read_links(spark, data_dir))


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per page and batch, then estimate distinct sources per page."""
    batch_sketches = sketches.source_sketches(_read_links(spark, data_dir), "batch_no")
    store = publish_tables(
        open_output_store(spark, output_dir), {SOURCE_SKETCHES: batch_sketches}
    )
    return sketches.estimate_sources(store.read(SOURCE_SKETCHES))


def approx_backlink_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages can reach each page within one, two and three hops."""
    return sketches.backlink_reach(_read_links(spark, data_dir))


def merge_link_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each batch into the stored reversed graph, tracking first- and last-seen times."""
    store = open_output_store(spark, output_dir)
    merge_links(store, _read_links(spark, data_dir))
    return store.read(INLINKS)


def export_link_matrix_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign stable page IDs batch by batch and export the reversed graph as text."""
    store = open_output_store(spark, output_dir)
    export_link_matrix(store, _read_links(spark, data_dir))
    return read_link_matrix(store)


def suggest_links_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 10 new link suggestions per source page and a report of hits on a 10% holdout set."""
    links = _read_links(spark, data_dir).where("src != dst").select("src", "dst")
    is_holdout = expr("crc32(src || ' ' || dst) % 10 = 0")
    train_links = links.where(~is_holdout)
    holdout_links = materialize(links.where(is_holdout).distinct())
    estimated_rows = (
        10 * train_links.agg(approx_count_distinct("src")).first()[0]
        + holdout_links.count()
    )
    evaluated_suggestions = suggestions.mark_hits(
        suggestions.suggest_links(train_links), holdout_links, estimated_rows
    )
    store = open_output_store(spark, output_dir)
    with store.change() as transaction:
        transaction.replace(SUGGESTIONS, evaluated_suggestions)
        report = (
            holdout_links.count(),
            transaction.read(SUGGESTIONS).where("hit").count(),
        )
        transaction.replace(
            SUGGESTION_REPORT,
            create_local_df(spark, [report], SUGGESTION_REPORT.schema),
        )
    release(holdout_links)
    return store.read(SUGGESTIONS)


def stream_inlink_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the links as a stream, maintaining in-link and distinct source counts per page."""
    store = replay(
        _read_links(spark, data_dir),
        streams.track_inlinks,
        output_path(spark, output_dir),
    )
    return store.read(streams.INLINK_TOTALS)


def stream_daily_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the batches as a stream, counting on-time and late links separately for each day."""
    links = _read_links(spark, data_dir)
    output_dir = output_path(spark, output_dir)
    store = replay(links, streams.track_daily_links, output_dir, pieces="batch_no")
    return store.read(streams.DAILY_TOTALS)
