-- Counts on which the daily export and the current cells disagree.
WITH current AS (
  SELECT row_key, "column", arg_max(value, version) AS value FROM login_cells GROUP BY row_key, "column"
),
cells AS (
  SELECT decode(row_key) AS row_key, substr(decode("column"), 3) AS counter,
         CASE WHEN regexp_full_match(try(decode(value)), '\s*[+-]?[0-9]+\s*')
              THEN try_cast(trim(regexp_extract(try(decode(value)), '[+-]?[0-9]+')) AS BIGINT) END AS cell_value
  FROM current WHERE starts_with(decode("column"), 'c:')
),
listed AS (
  SELECT emp_id || '#' || Date AS row_key, counter, list_sort(list(DISTINCT CAST(v AS BIGINT)) FILTER (v IS NOT NULL)) AS vals
  FROM (SELECT emp_id, Date, unnest(['after_hours_logins', 'distinct_hosts', 'failed_logins', 'logins', 'password_resets', 'vpn_logins']) AS counter,
               unnest([after_hours_logins, distinct_hosts, failed_logins, logins, password_resets, vpn_logins]) AS v
        FROM login_matrix)
  GROUP BY ALL
)
SELECT row_key, counter, coalesce(vals, []) AS export_values, cell_value
FROM listed FULL JOIN cells USING (row_key, counter)
WHERE coalesce(vals, []) <> CASE WHEN cell_value IS NULL THEN [] ELSE [cell_value] END
