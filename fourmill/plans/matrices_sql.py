"""DuckDB reference queries for ``matrices``, written for clarity rather than scale."""

_IS_CLEAN = "coalesce(len(list_filter(vals, lambda x: isfinite(x))) = len(vals), false)"
_SUM_SQUARES_SQL = "coalesce(list_sum(list_transform(vals, lambda x: x * x)), 0)"
_CELL_COLUMNS = "row_id, matrix_name, generate_subscripts(vals, 1)::INTEGER AS col_no, unnest(vals) AS x"

_CLEAN_CTES = f"""
clean AS (SELECT *, {_SUM_SQUARES_SQL} AS squares FROM matrix_rows WHERE {_IS_CLEAN}),
cells AS (SELECT {_CELL_COLUMNS}, len(vals) AS width FROM clean)"""

_CELL_PAIRS_JOIN = """
cells a JOIN cells b ON a.row_id = b.row_id AND a.width = 50"""

FROBENIUS_NORMS = f"""
WITH {_CLEAN_CTES} SELECT matrix_name, sqrt(sum(squares)) AS norm FROM clean GROUP BY matrix_name"""

ROW_NORMS = f"""
WITH {_CLEAN_CTES}
SELECT row_id, matrix_name, len(vals)::INTEGER AS cell_count, squares AS sum_squares,
       sqrt(squares) AS norm,
       squares / nullif(sum(squares) OVER (PARTITION BY matrix_name), 0) AS share
FROM clean"""

MATRIX_NORMS = f"""
WITH {_CLEAN_CTES},
by_row AS (SELECT matrix_name, sum(abs(x)) AS total FROM cells GROUP BY matrix_name, row_id),
by_column AS (SELECT matrix_name, sum(abs(x)) AS total FROM cells GROUP BY matrix_name, col_no)
SELECT matrix_name, count(*) AS row_count, sqrt(sum(squares)) AS frobenius,
  (SELECT coalesce(max(total), 0) FROM by_row WHERE matrix_name = m.matrix_name) AS max_row_sum,
  (SELECT coalesce(max(total), 0) FROM by_column WHERE matrix_name = m.matrix_name) max_column_sum,
  (SELECT coalesce(max(abs(x)), 0) FROM cells WHERE matrix_name = m.matrix_name) AS max_abs
FROM clean m GROUP BY matrix_name"""

COLUMN_STATISTICS = f"""
WITH cells AS (SELECT *, if(isfinite(x), x, NULL) AS good FROM (SELECT {_CELL_COLUMNS} FROM matrix_rows))
SELECT matrix_name, col_no, count(good) AS good_cells, count(*) - count(good) AS bad_cells,
       min(good) AS min_val, max(good) AS max_val, avg(good) AS mean_val,
       stddev_pop(good) AS std_dev, sqrt(sum(good * good)) AS norm
FROM cells GROUP BY matrix_name, col_no"""

NORMALIZED_CELLS = f"""
WITH {_CLEAN_CTES}
SELECT row_id, col_no, matrix_name,
       coalesce(x / nullif(sqrt(sum(x * x) OVER (PARTITION BY matrix_name)), 0), 0) AS val
FROM cells"""

GRAM_MATRIX = f"""
WITH {_CLEAN_CTES}
SELECT a.matrix_name, a.col_no AS col_a, b.col_no AS col_b, sum(a.x * b.x) AS product_sum
FROM {_CELL_PAIRS_JOIN} AND a.col_no <= b.col_no GROUP BY ALL"""

COLUMN_CORRELATIONS = f"""
WITH {_CLEAN_CTES}
SELECT a.matrix_name, a.col_no AS col_a, b.col_no AS col_b,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM {_CELL_PAIRS_JOIN} AND a.col_no < b.col_no GROUP BY ALL"""

MATRIX_DRIFT = f"""
WITH latest AS (
  FROM matrix_edits WHERE isfinite(new_val)
  QUALIFY row_number() OVER (
    PARTITION BY row_id, col_no ORDER BY edited_at DESC, edit_id DESC) = 1),
cells AS (
  SELECT matrix_name, new_val, if(isfinite(x), x, 0) AS old, coalesce(new_val, old) AS new
  FROM (SELECT {_CELL_COLUMNS} FROM matrix_rows) LEFT JOIN latest USING (row_id, col_no)
  UNION ALL SELECT matrix_name, NULL, 0, 0 FROM matrix_rows)
SELECT matrix_name, count(new_val) AS edited_cells, sqrt(sum(old * old)) AS norm_before,
       sqrt(sum(new * new)) AS norm_after, sqrt(sum((new - old) * (new - old))) AS change_norm
FROM cells GROUP BY matrix_name"""

RUNNING_NORMS = f"""
SELECT matrix_name, count(*) FILTER (clean) AS row_count,
       count(*) FILTER (NOT clean) AS rejected_rows,
       sum(if(clean, len(vals), 0))::BIGINT AS cell_count,
       sqrt(sum(if(clean, {_SUM_SQUARES_SQL}, 0))) AS norm
FROM (SELECT *, {_IS_CLEAN} AS clean FROM matrix_rows) GROUP BY matrix_name"""
