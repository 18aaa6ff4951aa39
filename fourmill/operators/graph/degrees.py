"""Link counts per page and per pair of pages.

Links are first aggregated by page pair, a key that avoids skew by spreading hubs across all tasks,
and only then summed per page with partial aggregation. Most pairs occur once or twice, so links are
repartitioned before counting, with the number of partitions based on the row count. This keeps any
one task from holding the pairs of an entire file.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from fourmill.operators.graph.reverse import filter_valid_links
from fourmill.operators.ranking import first_k_per_group
from fourmill.operators.skew import join_lookup
from fourmill.settings import estimate_aggregation_partitions


def link_counts(links: DataFrame) -> DataFrame:
    """Return ``src, dst, n``: each distinct link and its row count."""
    return _group_by_pair(links, "src", "dst").agg(count("*").alias("n"))


def _group_by_pair(links: DataFrame, *exprs: str) -> GroupedData:
    """Select ``exprs`` from the valid links and group by the first two columns."""
    projected = filter_valid_links(links).selectExpr(*exprs)
    num_partitions = estimate_aggregation_partitions(links.sparkSession, links.count())
    return projected.repartition(num_partitions, *projected.columns[:2]).groupBy(
        projected.columns[:2]
    )


def pair_counts(links: DataFrame) -> DataFrame:
    """Count ``a_to_b`` and ``b_to_a`` rows per ``page_a <= page_b``. Self-links count in both."""
    pair_exprs = "least(src, dst) AS page_a", "greatest(src, dst) AS page_b"
    pairs = _group_by_pair(
        links, *pair_exprs, "src <= dst AS forth", "src >= dst AS back"
    )
    return pairs.agg(
        expr("count_if(forth) AS a_to_b"), expr("count_if(back) AS b_to_a")
    )


def page_degrees(links: DataFrame) -> DataFrame:
    """Count each page's rows (``*_links``) and distinct neighbours (``*_pages``) per direction."""
    endpoints = link_counts(links).selectExpr(
        "posexplode(array(dst, src)) AS (outgoing, page)", "n", "src = dst AS loop"
    )
    return endpoints.groupBy("page").agg(
        expr("sum(n * (1 - outgoing)) AS in_links"),
        expr("sum(n * outgoing) AS out_links"),
        expr("sum(1 - outgoing) AS in_pages"),
        expr("sum(outgoing) AS out_pages"),
        expr("sum(if(loop, n * outgoing, 0)) AS self_links"),
    )


def degree_distribution(links: DataFrame) -> DataFrame:
    """Return page counts per in- and out-degree, and the fraction with at least that degree."""
    histogram = (
        page_degrees(links)
        .selectExpr(
            "explode(map('in', in_pages, 'out', out_pages)) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("page_count"))
    )
    # A graph with m edges has at most sqrt(2m) + 1 distinct degrees, so this window is small.
    window = Window.partitionBy("direction")
    cumulative_count = F.sum("page_count").over(window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("page_count").over(window)
    )


def most_linked(links: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` pages by distinct source count, excluding self-links.

    Ties go to the smaller page.
    """
    sort_keys = (desc("source_count"), "page")
    return (
        link_counts(links.where("src != dst"))
        .groupBy(col("dst").alias("page"))
        .agg(count("*").alias("source_count"), F.sum("n").alias("link_count"))
        .orderBy(*sort_keys)
        .limit(k)
        .select(row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*")
    )


def mutual_links(links: DataFrame) -> DataFrame:
    """Return the pairs of distinct pages that link to each other."""
    return pair_counts(links.where("src != dst")).where("a_to_b > 0 AND b_to_a > 0")


def adjacency_norms(links: DataFrame) -> DataFrame:
    """Compute the link-count matrix's size, Frobenius norm and distance from its transpose.

    Returns one row, or no rows if the graph has no links.
    """
    # Each endpoint of a pair contributes the cell in its own matrix row.
    cells = pair_counts(links).selectExpr(
        "posexplode(array_distinct(array(page_a, page_b))) AS (side, page)",
        "a_to_b",
        "b_to_a",
    )
    per_page = (
        cells.selectExpr(
            "page", "if(side = 0, a_to_b, b_to_a) AS cell", "a_to_b - b_to_a AS gap"
        )
        .groupBy("page")
        .agg(
            expr("count_if(cell > 0) AS filled"),
            expr("sum(double(cell) * cell) AS squares"),
            expr("sum(double(gap) * gap) AS gap_squares"),
        )
    )
    return per_page.selectExpr(
        "count(*) AS page_count",
        "sum(filled) AS filled_cells",
        "sqrt(sum(squares)) AS norm",
        "sqrt(sum(gap_squares)) AS reverse_distance",
    ).where("page_count > 0")


def recrawl_changes(links: DataFrame) -> DataFrame:
    """Count the sources each ``dst`` gained, lost and kept between each source's last two crawls."""
    crawled_links = (
        filter_valid_links(links)
        .where("crawled_at IS NOT NULL")
        .select("src", "dst", "crawled_at")
    )
    crawls = crawled_links.select("src", "crawled_at").distinct()
    recrawled_sources = (
        first_k_per_group(crawls, ["src"], [desc("crawled_at")], 2)
        .groupBy("src")
        .agg(F.min("crawled_at").alias("previous"), F.max("crawled_at").alias("latest"))
        .where("previous < latest")
    )
    return (
        join_lookup(crawled_links, recrawled_sources, "src")
        .where("crawled_at >= previous")
        .groupBy("src", "dst")
        .agg(
            expr("any(crawled_at = previous) AS was"),
            expr("any(crawled_at = latest) AS now"),
        )
        .groupBy("dst")
        .agg(
            expr("count_if(NOT was) AS gained"),
            expr("count_if(NOT now) AS lost"),
            expr("count_if(was AND now) AS kept"),
        )
    )
