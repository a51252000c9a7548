-- The newest version of every (row_key, column).
WITH current AS (
  SELECT row_key, "column", arg_max(value, version) AS value, max(version) AS version
  FROM login_cells GROUP BY row_key, "column"
)
SELECT row_key, "column", value, version FROM current
