"""Reverse a link graph into inbound edges and adjacency lists."""

from pyspark.sql import DataFrame

from fourmill.operators.lists import sorted_chunks, sorted_lists

# Exceeds the maximum array length, so any list fits in a single chunk of this size.
_MAX_CHUNK_SIZE = 2**31 - 1

_VALID_LINK_CONDITION = "src IS NOT NULL AND dst IS NOT NULL"


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Return the links where both ``src`` and ``dst`` are non-null."""
    return links.where(_VALID_LINK_CONDITION)


def filter_invalid_links(links: DataFrame) -> DataFrame:
    """Return the links where ``src`` or ``dst`` is null."""
    return links.where(f"NOT ({_VALID_LINK_CONDITION})")


def reverse_edges(links: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, leaving the other columns unchanged."""
    renames = {"src": "dst", "dst": "src"}
    return links.toDF(*(renames.get(name, name) for name in links.columns)).select(
        *links.columns
    )


def collect_adjacency(
    links: DataFrame,
    key: str,
    neighbour: str,
    output_col: str,
    chunk_size: int | None = None,
) -> DataFrame:
    """Build a sorted adjacency list for each ``key``, including duplicates and self-loops.

    By default each key gets one row, and the query fails if a list exceeds Spark's 2 GB row limit.
    Set ``chunk_size`` to avoid the limit by splitting lists into rows numbered by ``chunk_no``.
    """
    if chunk_size is None:
        return sorted_chunks(links, key, neighbour, output_col, _MAX_CHUNK_SIZE).drop(
            "chunk_no"
        )
    return sorted_chunks(links, key, neighbour, output_col, chunk_size)


def reverse_graph(links: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Return ``dst, sources``, listing the source of every inbound link for each target page."""
    return collect_adjacency(links, "dst", "src", "sources", chunk_size)


def reverse_graph_by_size(
    links: DataFrame, chunk_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``reverse_graph``, but return full lists for non-hub pages and chunks for any hubs."""
    return sorted_lists(links, "dst", "src", "sources", chunk_size)
