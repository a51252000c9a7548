-- Employee-days with events that landed over 72 hours late: published, late and restated counts.
WITH every_copy AS (
  SELECT event_id, emp_id, event_type, event_ts, ingest_ts FROM login_events
  UNION ALL SELECT event_id, emp_id, event_type, event_ts, ingest_ts FROM login_backlog
),
first_copy AS (
  SELECT * FROM every_copy
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY ingest_ts, emp_id NULLS FIRST, event_type NULLS FIRST, event_ts NULLS FIRST) = 1
),
counted AS (
  SELECT emp_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(event_type)) AS kind,
         ingest_ts - event_ts > INTERVAL 72 HOUR AS is_late
  FROM first_copy
  WHERE emp_id IS NOT NULL
    AND lower(trim(event_type)) IN ('login', 'login_failed', 'logout', 'mfa_challenge', 'password_reset')
)
SELECT emp_id, day, count(*) FILTER (WHERE NOT is_late) AS published, count(*) FILTER (WHERE is_late) AS late,
       count(*) FILTER (WHERE kind = 'login') AS login, count(*) FILTER (WHERE kind = 'login_failed') AS login_failed,
       count(*) FILTER (WHERE kind = 'logout') AS logout, count(*) FILTER (WHERE kind = 'mfa_challenge') AS mfa_challenge,
       count(*) FILTER (WHERE kind = 'password_reset') AS password_reset
FROM counted GROUP BY emp_id, day HAVING count(*) FILTER (WHERE is_late) > 0
