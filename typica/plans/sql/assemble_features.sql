-- The eight repaired, filled features as one ordered array.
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
),
wide AS (
  SELECT max(CASE WHEN feature = 'logins' THEN lower END) AS lo_logins, max(CASE WHEN feature = 'logins' THEN upper END) AS hi_logins, max(CASE WHEN feature = 'logins' THEN median END) AS med_logins,
         max(CASE WHEN feature = 'failed_logins' THEN lower END) AS lo_failed_logins, max(CASE WHEN feature = 'failed_logins' THEN upper END) AS hi_failed_logins, max(CASE WHEN feature = 'failed_logins' THEN median END) AS med_failed_logins,
         max(CASE WHEN feature = 'vpn_logins' THEN lower END) AS lo_vpn_logins, max(CASE WHEN feature = 'vpn_logins' THEN upper END) AS hi_vpn_logins, max(CASE WHEN feature = 'vpn_logins' THEN median END) AS med_vpn_logins,
         max(CASE WHEN feature = 'after_hours_logins' THEN lower END) AS lo_after_hours_logins, max(CASE WHEN feature = 'after_hours_logins' THEN upper END) AS hi_after_hours_logins, max(CASE WHEN feature = 'after_hours_logins' THEN median END) AS med_after_hours_logins,
         max(CASE WHEN feature = 'distinct_hosts' THEN lower END) AS lo_distinct_hosts, max(CASE WHEN feature = 'distinct_hosts' THEN upper END) AS hi_distinct_hosts, max(CASE WHEN feature = 'distinct_hosts' THEN median END) AS med_distinct_hosts,
         max(CASE WHEN feature = 'password_resets' THEN lower END) AS lo_password_resets, max(CASE WHEN feature = 'password_resets' THEN upper END) AS hi_password_resets, max(CASE WHEN feature = 'password_resets' THEN median END) AS med_password_resets,
         max(CASE WHEN feature = 'session_minutes' THEN lower END) AS lo_session_minutes, max(CASE WHEN feature = 'session_minutes' THEN upper END) AS hi_session_minutes, max(CASE WHEN feature = 'session_minutes' THEN median END) AS med_session_minutes,
         max(CASE WHEN feature = 'mb_uploaded' THEN lower END) AS lo_mb_uploaded, max(CASE WHEN feature = 'mb_uploaded' THEN upper END) AS hi_mb_uploaded, max(CASE WHEN feature = 'mb_uploaded' THEN median END) AS med_mb_uploaded
  FROM fences
)
SELECT Date, emp_id,
       [coalesce(CASE WHEN CAST(logins AS DOUBLE) < lo_logins OR CAST(logins AS DOUBLE) > hi_logins THEN med_logins ELSE CAST(logins AS DOUBLE) END, med_logins), coalesce(CASE WHEN CAST(failed_logins AS DOUBLE) < lo_failed_logins OR CAST(failed_logins AS DOUBLE) > hi_failed_logins THEN med_failed_logins ELSE CAST(failed_logins AS DOUBLE) END, med_failed_logins), coalesce(CASE WHEN CAST(vpn_logins AS DOUBLE) < lo_vpn_logins OR CAST(vpn_logins AS DOUBLE) > hi_vpn_logins THEN med_vpn_logins ELSE CAST(vpn_logins AS DOUBLE) END, med_vpn_logins), coalesce(CASE WHEN CAST(after_hours_logins AS DOUBLE) < lo_after_hours_logins OR CAST(after_hours_logins AS DOUBLE) > hi_after_hours_logins THEN med_after_hours_logins ELSE CAST(after_hours_logins AS DOUBLE) END, med_after_hours_logins), coalesce(CASE WHEN CAST(distinct_hosts AS DOUBLE) < lo_distinct_hosts OR CAST(distinct_hosts AS DOUBLE) > hi_distinct_hosts THEN med_distinct_hosts ELSE CAST(distinct_hosts AS DOUBLE) END, med_distinct_hosts), coalesce(CASE WHEN CAST(password_resets AS DOUBLE) < lo_password_resets OR CAST(password_resets AS DOUBLE) > hi_password_resets THEN med_password_resets ELSE CAST(password_resets AS DOUBLE) END, med_password_resets), coalesce(CASE WHEN CAST(session_minutes AS DOUBLE) < lo_session_minutes OR CAST(session_minutes AS DOUBLE) > hi_session_minutes THEN med_session_minutes ELSE CAST(session_minutes AS DOUBLE) END, med_session_minutes), coalesce(CASE WHEN CAST(mb_uploaded AS DOUBLE) < lo_mb_uploaded OR CAST(mb_uploaded AS DOUBLE) > hi_mb_uploaded THEN med_mb_uploaded ELSE CAST(mb_uploaded AS DOUBLE) END, med_mb_uploaded)] AS features
FROM login_matrix, wide
