"""DuckDB reference queries for ``links``, written for clarity rather than scale."""

_GRAPH_CTES = """
good AS (FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
edges AS (SELECT src, dst, count(*) AS n FROM good GROUP BY ALL),
ends AS (SELECT src AS page FROM edges UNION SELECT dst FROM edges)"""

REVERSED_EDGES = (
    f"WITH {_GRAPH_CTES} SELECT dst AS src, src AS dst, crawled_at, batch_no FROM good"
)

INLINK_CHUNKS = f"""
WITH {_GRAPH_CTES},
numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) + 999) // 1000 AS chunk FROM good)
SELECT dst, chunk::INTEGER AS chunk_no, string_agg(src, ' ' ORDER BY src) AS sources,
       count(*)::INTEGER AS source_count
FROM numbered GROUP BY dst, chunk"""

PAGE_DEGREES = f"""
WITH {_GRAPH_CTES},
incoming AS (SELECT dst AS page, sum(n) AS n, count(*) AS partners FROM edges GROUP BY dst),
outgoing AS (SELECT src AS page, sum(n) AS n, count(*) AS partners FROM edges GROUP BY src),
loops AS (SELECT src AS page, n FROM edges WHERE src = dst)
SELECT page, coalesce(i.n, 0)::BIGINT AS in_links, coalesce(o.n, 0)::BIGINT AS out_links,
       coalesce(i.partners, 0) AS in_pages, coalesce(o.partners, 0) AS out_pages,
       coalesce(loops.n, 0) AS self_links
FROM ends LEFT JOIN incoming i USING (page) LEFT JOIN outgoing o USING (page)
LEFT JOIN loops USING (page)"""

DEGREE_DISTRIBUTION = f"""
WITH degrees AS ({PAGE_DEGREES})
SELECT direction, degree, count(*) AS page_count,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
         / (SELECT count(*) FROM degrees) AS share_at_least
FROM (SELECT 'in' AS direction, in_pages AS degree FROM degrees
      UNION ALL SELECT 'out', out_pages FROM degrees)
GROUP BY direction, degree"""

TOP_LINKED_PAGES = f"""
WITH {_GRAPH_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, dst)::INTEGER AS place, dst AS page,
       count(*) AS source_count, sum(n)::BIGINT AS link_count
FROM edges WHERE src != dst GROUP BY dst QUALIFY place <= 100"""

MUTUAL_LINKS = f"""
WITH {_GRAPH_CTES}
SELECT a.src AS page_a, a.dst AS page_b, a.n AS a_to_b, b.n AS b_to_a
FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""

LINK_MATRIX_NORMS = f"""
WITH {_GRAPH_CTES}
SELECT (SELECT count(*) FROM ends) AS page_count, count(a.n) AS filled_cells,
       sqrt(sum(a.n * a.n)) AS norm,
       sqrt(sum(pow(coalesce(a.n, 0) - coalesce(b.n, 0), 2))) AS reverse_distance
FROM edges a FULL JOIN edges b ON a.src = b.dst AND a.dst = b.src HAVING count(*) > 0"""

RECRAWL_CHANGES = f"""
WITH {_GRAPH_CTES},
seen AS (
  SELECT DISTINCT src, dst, dense_rank() OVER (PARTITION BY src ORDER BY crawled_at DESC) AS age
  FROM good WHERE crawled_at IS NOT NULL),
compared AS (
  SELECT src, dst, list_sort(list(age)) AS ages FROM seen
  WHERE age <= 2 AND src IN (SELECT src FROM seen WHERE age = 2) GROUP BY ALL)
SELECT dst, count(*) FILTER (ages = [1]) AS gained, count(*) FILTER (ages = [2]) AS lost,
       count(*) FILTER (ages = [1, 2]) AS kept
FROM compared GROUP BY dst"""

COCITED_PAGES = f"""
WITH {_GRAPH_CTES}, cites AS (FROM edges WHERE src != dst)
SELECT a.dst AS page,
       row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst)::INTEGER AS place,
       b.dst AS related_page, count(*) AS shared_sources
FROM cites a JOIN cites b ON a.src = b.src AND a.dst != b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2 QUALIFY place <= 10"""

PAGE_TRIANGLES = f"""
WITH {_GRAPH_CTES},
sides AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src != dst),
corners AS (
  SELECT unnest([x.a, x.b, y.b]) AS page
  FROM sides x JOIN sides y ON x.b = y.a SEMI JOIN sides z ON z.a = x.a AND z.b = y.b),
degrees AS (
  SELECT page, count(*) AS d FROM (SELECT unnest([a, b]) AS page FROM sides) GROUP BY ALL),
totals AS (SELECT page, count(*) AS t FROM corners GROUP BY ALL)
SELECT page, coalesce(d, 0) AS neighbour_count, coalesce(t, 0) AS triangles,
       coalesce(2 * t / (d * (d - 1)), 0) AS clustering
FROM ends LEFT JOIN degrees USING (page) LEFT JOIN totals USING (page)"""

MERGED_INLINKS = f"""
WITH {_GRAPH_CTES}
SELECT dst, src, count(*) AS link_count, min(crawled_at) AS first_seen,
       max(crawled_at) AS last_seen, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM good GROUP BY dst, src"""

INLINK_TOTALS = f"""
WITH {_GRAPH_CTES}
SELECT dst, count(*) AS link_count, count(DISTINCT src) AS source_count,
       max(crawled_at) AS last_seen
FROM good GROUP BY dst"""

DAILY_LINKS = f"""
WITH {_GRAPH_CTES},
timed AS (SELECT *, epoch_us(crawled_at) AS micros FROM good WHERE crawled_at IS NOT NULL),
marks AS (
  SELECT batch_no, max(max(micros)) OVER (
    ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM timed GROUP BY batch_no),
judged AS (
  SELECT make_timestamp(micros)::DATE AS crawl_day, dst,
         coalesce(newest_before - micros > 48 * 3600e6, false) AS late
  FROM timed JOIN marks USING (batch_no))
SELECT crawl_day, count(*) FILTER (NOT late) AS timely_links, count(*) FILTER (late) AS late_links,
       count(DISTINCT dst) FILTER (NOT late) AS timely_targets
FROM judged GROUP BY crawl_day"""

LINK_MATRIX_ENTRIES = f"""
WITH {_GRAPH_CTES},
pages AS (
  SELECT page, row_number() OVER (ORDER BY min(batch_no), page) AS page_no
  FROM (SELECT unnest([src, dst]) AS page, batch_no FROM good) GROUP BY page)
SELECT row_number() OVER (ORDER BY linked.page_no, linking.page_no) AS entry_no,
       linked.page_no AS row_no, linking.page_no AS col_no, dst, src, n AS link_count
FROM edges JOIN pages linked ON linked.page = dst JOIN pages linking ON linking.page = src"""
