"""A persisted reverse link graph with first-seen and last-seen timestamps for each in-link."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fourmill.incremental.deliveries import apply_new_batches
from fourmill.operators.graph.reverse import filter_invalid_links, filter_valid_links
from fourmill.sources.store import Change, Dataset, Store
from fourmill.sources.tables import SCHEMAS


def _aggregate_links(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("dst", "src").agg(
        expr("sum(link_count) AS link_count"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
        expr("min(first_batch) AS first_batch"),
        expr("max(last_batch) AS last_batch"),
    )


INLINKS = Dataset(
    "inlinks",
    "dst string, src string, link_count bigint, first_seen timestamp, last_seen timestamp, "
    "first_batch int, last_batch int",
    _aggregate_links,
)
REJECTED_LINKS = Dataset("rejected", SCHEMAS["links"])


def merge_links(store: Store, links: DataFrame) -> None:
    """Upsert each new crawl batch into ``INLINKS`` and quarantine links with a missing endpoint.

    The table is keyed by ``(dst, src)``, so a high-degree page's rows are distributed across tasks.
    """

    def apply_batch(change: Change, batch_df: DataFrame, _: int) -> None:
        valid_df = filter_valid_links(batch_df).selectExpr(
            "dst",
            "src",
            "1L AS link_count",
            "crawled_at AS first_seen",
            "crawled_at AS last_seen",
            "batch_no AS first_batch",
            "batch_no AS last_batch",
        )
        change.add({INLINKS: valid_df, REJECTED_LINKS: filter_invalid_links(batch_df)})

    apply_new_batches(store, links, apply_batch)
    store.compact(INLINKS)
