-- Tukey fences from the midpoint quartiles, factor 1.5.
WITH long AS (
  SELECT 'logins' AS feature, 0 AS pos, CAST(logins AS DOUBLE) AS v FROM login_matrix
  UNION ALL SELECT 'failed_logins' AS feature, 1 AS pos, CAST(failed_logins AS DOUBLE) AS v FROM login_matrix
  UNION ALL SELECT 'vpn_logins' AS feature, 2 AS pos, CAST(vpn_logins AS DOUBLE) AS v FROM login_matrix
  UNION ALL SELECT 'after_hours_logins' AS feature, 3 AS pos, CAST(after_hours_logins AS DOUBLE) AS v FROM login_matrix
  UNION ALL SELECT 'distinct_hosts' AS feature, 4 AS pos, CAST(distinct_hosts AS DOUBLE) AS v FROM login_matrix
  UNION ALL SELECT 'password_resets' AS feature, 5 AS pos, CAST(password_resets AS DOUBLE) AS v FROM login_matrix
  UNION ALL SELECT 'session_minutes' AS feature, 6 AS pos, CAST(session_minutes AS DOUBLE) AS v FROM login_matrix
  UNION ALL SELECT 'mb_uploaded' AS feature, 7 AS pos, CAST(mb_uploaded AS DOUBLE) AS v FROM login_matrix
),
sorted AS (
  SELECT feature, pos, count(v) AS n, list(v ORDER BY v) FILTER (WHERE v IS NOT NULL) AS xs
  FROM long GROUP BY feature, pos
),
quartiles AS (
  SELECT feature, pos, n,
         CASE WHEN n > 0 THEN (xs[CAST(floor((n - 1) * 0.25) AS BIGINT) + 1] + xs[CAST(ceil((n - 1) * 0.25) AS BIGINT) + 1]) / 2 END AS q1,
         CASE WHEN n > 0 THEN (xs[CAST(floor((n - 1) * 0.5) AS BIGINT) + 1] + xs[CAST(ceil((n - 1) * 0.5) AS BIGINT) + 1]) / 2 END AS median,
         CASE WHEN n > 0 THEN (xs[CAST(floor((n - 1) * 0.75) AS BIGINT) + 1] + xs[CAST(ceil((n - 1) * 0.75) AS BIGINT) + 1]) / 2 END AS q3
  FROM sorted
),
fences AS (
  SELECT feature, pos, n, q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM quartiles
)
SELECT feature, q1, median, q3, iqr, lower, upper FROM fences
