"""Export the reverse link graph for numeric tools as a sparse matrix with stable page indices.

Each batch assigns its new pages indices after all existing ones, so a vector computed from one
export stays aligned with the next.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, from_csv, inline

from fourmill.incremental.deliveries import apply_new_batches
from fourmill.operators.graph.model import join_ends
from fourmill.operators.graph.reverse import filter_valid_links
from fourmill.operators.numbering import add_row_numbers
from fourmill.operators.skew import join_lookups, materialize_and_measure
from fourmill.sources.lines import as_numbered_lines
from fourmill.sources.scratch import checkpoint
from fourmill.sources.store import Change, Dataset, Store

PAGES = Dataset("pages", "page string, page_no bigint")
ENTRIES = Dataset(
    "entries",
    "row_no bigint, col_no bigint, link_count bigint",
    lambda df: df.groupBy("row_no", "col_no").agg(
        F.sum("link_count").alias("link_count")
    ),
)
EXPORT = "matrix"


def export_link_matrix(store: Store, links: DataFrame) -> None:
    """Apply new batches of ``src, dst, batch_no`` rows and export the matrix if it has changed.

    The output is in coordinate (COO) format: each line contains the target index, source index and
    link count. When read in file name order, entries are sorted by row, then column.
    """
    apply_new_batches(store, filter_valid_links(links), _apply_link_batch)
    applied_batches = store.notes.get("deliveries", [])
    if store.notes.get("exported") == applied_batches:
        return
    entries = store.read(ENTRIES).orderBy("row_no", "col_no")
    with store.change() as change:
        lines = entries.select(concat_ws(" ", "row_no", "col_no", "link_count"))
        lines.write.option("maxRecordsPerFile", 0).text(change.replace_files(EXPORT))
        change.notes["exported"] = applied_batches


def read_link_matrix(store: Store) -> DataFrame:
    """Read exported entries with their line number (``entry_no``) and source and target pages."""
    text = store.spark.read.text(store.folders(EXPORT))
    lines = as_numbered_lines(
        text.selectExpr("value", "_metadata", f"'{EXPORT}' AS file_name")
    )
    fields = from_csv("line_text", ENTRIES.schema, {"sep": " ", "mode": "FAILFAST"})
    entries = lines.select(col("line_no").alias("entry_no"), inline(array(fields)))
    pages = materialize_and_measure(store.read(PAGES))
    endpoints = {"row_no": "dst", "col_no": "src"}
    lookups = {
        key: pages.pick(**{key: "page_no", name: "page"})
        for key, name in endpoints.items()
    }
    return join_lookups(entries, lookups).select(
        "entry_no", *endpoints, *endpoints.values(), "link_count"
    )


def _apply_link_batch(change: Change, links: DataFrame, _: int) -> None:
    link_counts = checkpoint(
        links.groupBy("src", "dst").agg(count("*").alias("link_count"))
    )
    batch_pages = link_counts.selectExpr("explode(array(src, dst)) AS page").distinct()
    batch_pages = checkpoint(batch_pages.join(change.read(PAGES), "page", "left"))
    page_count = change.notes.get("page_count", 0)
    new_pages = add_row_numbers(
        batch_pages.where("page_no IS NULL").select("page"),
        "page",
        "page_no",
        page_count + 1,
    )
    pages = materialize_and_measure(
        batch_pages.where("page_no IS NOT NULL").union(new_pages.frame)
    )
    entries = join_ends(link_counts, pages, "page").withColumnsRenamed(
        {"dst_page_no": "row_no", "src_page_no": "col_no"}
    )
    change.add(
        {PAGES: pages.frame.where(col("page_no") > page_count), ENTRIES: entries}
    )
    change.notes["page_count"] = page_count + new_pages.rows
