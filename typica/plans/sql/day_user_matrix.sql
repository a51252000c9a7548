-- One row per day: every counted employee in ascending order and that day's counts.
WITH firsts AS (
  SELECT event_id, emp_id, event_type, event_ts, ingest_ts FROM (
    SELECT event_id, emp_id, event_type, event_ts, ingest_ts,
           row_number() OVER (PARTITION BY event_id
                              ORDER BY ingest_ts, emp_id NULLS FIRST, event_type NULLS FIRST, event_ts NULLS FIRST) AS rn
    FROM login_events) WHERE rn = 1
),
counted AS (
  SELECT event_id, emp_id, lower(trim(event_type)) AS event_type, event_ts,
         CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, hour(event_ts AT TIME ZONE 'UTC') AS hr
  FROM firsts
  WHERE emp_id IS NOT NULL
    AND lower(trim(event_type)) IN ('login', 'login_failed', 'logout', 'mfa_challenge', 'password_reset')
),
emps AS (SELECT list(DISTINCT emp_id ORDER BY emp_id) AS ids FROM counted),
per AS (SELECT day, emp_id, count(*) AS n FROM counted GROUP BY day, emp_id),
days AS (SELECT day, map_from_entries(list(struct_pack(k := emp_id, v := n))) AS m FROM per GROUP BY day)
SELECT day, CAST(ids AS BIGINT[]) AS emp_ids,
       CAST(list_transform(ids, lambda e: coalesce(m[e], 0)) AS BIGINT[]) AS counts
FROM days, emps
