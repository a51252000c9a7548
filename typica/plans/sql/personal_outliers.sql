-- Values outside the fences of the employee's own midpoint quartiles, factor 1.5.
WITH long AS (
  SELECT "Date", emp_id, feature, value FROM (
    SELECT "Date", emp_id, CAST(logins AS DOUBLE) AS logins, CAST(failed_logins AS DOUBLE) AS failed_logins,
           CAST(vpn_logins AS DOUBLE) AS vpn_logins, CAST(after_hours_logins AS DOUBLE) AS after_hours_logins,
           CAST(distinct_hosts AS DOUBLE) AS distinct_hosts, CAST(password_resets AS DOUBLE) AS password_resets,
           session_minutes, mb_uploaded FROM login_matrix)
  UNPIVOT (value FOR feature IN (logins, failed_logins, vpn_logins, after_hours_logins, distinct_hosts, password_resets,
                                 session_minutes, mb_uploaded))
  WHERE NOT isnan(value)
),
sorted AS (
  SELECT emp_id, feature, count(*) AS n, list(value ORDER BY value) AS xs FROM long GROUP BY emp_id, feature
),
quartiles AS (
  SELECT emp_id, feature,
         (xs[CAST(floor((n - 1) * 0.25) AS BIGINT) + 1] + xs[CAST(ceil((n - 1) * 0.25) AS BIGINT) + 1]) / 2 AS q1,
         (xs[CAST(floor((n - 1) * 0.5) AS BIGINT) + 1] + xs[CAST(ceil((n - 1) * 0.5) AS BIGINT) + 1]) / 2 AS median,
         (xs[CAST(floor((n - 1) * 0.75) AS BIGINT) + 1] + xs[CAST(ceil((n - 1) * 0.75) AS BIGINT) + 1]) / 2 AS q3
  FROM sorted
),
fences AS (
  SELECT emp_id, feature, median, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quartiles
)
SELECT "Date", emp_id, feature, value, median, lower, upper
FROM long JOIN fences USING (emp_id, feature)
WHERE value < lower OR value > upper
