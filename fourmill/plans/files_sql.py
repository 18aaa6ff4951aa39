"""DuckDB reference queries for ``files``, run directly against the ``*_lines`` tables."""

from fourmill.plans.flowers_sql import VOTES_CTE, nearest, scaled_cte
from fourmill.plans.titles_sql import WHITESPACE_CHARS, build_keyword_lists_query

_TOKENS_EXPR = f"regexp_extract_all(line_text, '[^{WHITESPACE_CHARS}]+') AS tokens"
_IS_NUMBER = r"""
lambda t: regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(try_cast(t AS DOUBLE))"""

_MOVIE_LINES = """(
  SELECT *, string_split(line_text, ',') AS fields,
         CASE WHEN NOT regexp_matches(line_text, '^[0-9]') THEN 'skipped'
              WHEN len(fields) < 3 THEN 'malformed' ELSE 'accepted' END AS status
  FROM movie_lines)"""

_LINK_LINES = f"""(
  SELECT *, {_TOKENS_EXPR},
         CASE WHEN len(tokens) = 0 OR starts_with(tokens[1], '#') THEN 'skipped'
              WHEN len(tokens) = 1 THEN 'malformed' ELSE 'accepted' END AS status
  FROM link_lines)"""

_FLOWER_LINES = f"""(
  SELECT *, string_split(line_text, ',') AS fields,
         CASE WHEN fields[1] = 'Id' THEN 'skipped'
              WHEN len(fields) >= 6 AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
               AND len(list_filter(fields[2:5], {_IS_NUMBER})) = 4 THEN 'accepted'
              ELSE 'malformed' END AS status
  FROM flower_lines)"""

_MATRIX_LINES = f"""(
  SELECT *, {_TOKENS_EXPR},
         if(len(list_filter(tokens, {_IS_NUMBER})) = len(tokens), 'accepted', 'malformed') AS status
  FROM matrix_lines)"""

LOADED_MOVIES = f"""
SELECT file_name,
       if(regexp_full_match(fields[1], '[0-9]{{1,18}}'), try_cast(fields[1] AS BIGINT), NULL)
         AS movie_id,
       if(middle LIKE '"%"', replace(middle[2:-2], '""', '"'), middle) AS title,
       fields[-1] AS genres
FROM (SELECT *, array_to_string(fields[2:-2], ',') AS middle FROM {_MOVIE_LINES})
WHERE status = 'accepted'"""

LOADED_LINKS = f"""
SELECT file_name, tokens[1] AS src, tokens[2] AS dst FROM {_LINK_LINES} WHERE status = 'accepted'"""

LOADED_FLOWERS = f"""
SELECT file_name, fields[1]::BIGINT AS flower_id, fields[2]::DOUBLE AS sepal_length,
       fields[3]::DOUBLE AS sepal_width, fields[4]::DOUBLE AS petal_length,
       fields[5]::DOUBLE AS petal_width, nullif(fields[6], '') AS species
FROM {_FLOWER_LINES} WHERE status = 'accepted'"""

LOADED_CELLS = f"""
SELECT file_name, line_no, generate_subscripts(tokens, 1)::INTEGER AS col_no,
       unnest(tokens)::DOUBLE AS val
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
      FROM {_MATRIX_LINES})
WHERE status = 'accepted'"""

GENRE_KEYWORDS = build_keyword_lists_query(f"({LOADED_MOVIES})")

REVERSED_LINKS = f"""
SELECT dst, string_agg(src, ' ' ORDER BY src) AS sources, count(*) AS source_count
FROM ({LOADED_LINKS}) GROUP BY dst"""

FLOWER_SPECIES = f"""
WITH samples AS (
  SELECT flower_id AS id, [sepal_length, sepal_width, petal_length, petal_width] AS features,
         species AS label
  FROM ({LOADED_FLOWERS})),
{scaled_cte(4)}, {nearest(4)}, {VOTES_CTE}
SELECT id AS flower_id, label AS species FROM votes WHERE winner"""

FROBENIUS_NORM = f"""
SELECT sqrt(sum(coalesce(list_sum(list_transform(tokens::DOUBLE[], lambda x: x * x)), 0))) AS norm
FROM {_MATRIX_LINES} WHERE status = 'accepted' HAVING count(*) > 0"""

LINE_AUDIT = f"""
SELECT input_name, file_name, count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'malformed') AS malformed,
       min(line_id) FILTER (status = 'malformed') AS first_malformed
FROM (SELECT 'movie_lines' AS input_name, file_name, line_id, status FROM {_MOVIE_LINES}
      UNION ALL SELECT 'link_lines', file_name, line_id, status FROM {_LINK_LINES}
      UNION ALL SELECT 'flower_lines', file_name, line_id, status FROM {_FLOWER_LINES}
      UNION ALL SELECT 'matrix_lines', file_name, line_id, status FROM {_MATRIX_LINES})
GROUP BY input_name, file_name"""
