-- Counted events per UTC day and hour.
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
)
SELECT day,
       CAST(count(*) FILTER (WHERE hr = 0) AS BIGINT) AS h00,
       CAST(count(*) FILTER (WHERE hr = 1) AS BIGINT) AS h01,
       CAST(count(*) FILTER (WHERE hr = 2) AS BIGINT) AS h02,
       CAST(count(*) FILTER (WHERE hr = 3) AS BIGINT) AS h03,
       CAST(count(*) FILTER (WHERE hr = 4) AS BIGINT) AS h04,
       CAST(count(*) FILTER (WHERE hr = 5) AS BIGINT) AS h05,
       CAST(count(*) FILTER (WHERE hr = 6) AS BIGINT) AS h06,
       CAST(count(*) FILTER (WHERE hr = 7) AS BIGINT) AS h07,
       CAST(count(*) FILTER (WHERE hr = 8) AS BIGINT) AS h08,
       CAST(count(*) FILTER (WHERE hr = 9) AS BIGINT) AS h09,
       CAST(count(*) FILTER (WHERE hr = 10) AS BIGINT) AS h10,
       CAST(count(*) FILTER (WHERE hr = 11) AS BIGINT) AS h11,
       CAST(count(*) FILTER (WHERE hr = 12) AS BIGINT) AS h12,
       CAST(count(*) FILTER (WHERE hr = 13) AS BIGINT) AS h13,
       CAST(count(*) FILTER (WHERE hr = 14) AS BIGINT) AS h14,
       CAST(count(*) FILTER (WHERE hr = 15) AS BIGINT) AS h15,
       CAST(count(*) FILTER (WHERE hr = 16) AS BIGINT) AS h16,
       CAST(count(*) FILTER (WHERE hr = 17) AS BIGINT) AS h17,
       CAST(count(*) FILTER (WHERE hr = 18) AS BIGINT) AS h18,
       CAST(count(*) FILTER (WHERE hr = 19) AS BIGINT) AS h19,
       CAST(count(*) FILTER (WHERE hr = 20) AS BIGINT) AS h20,
       CAST(count(*) FILTER (WHERE hr = 21) AS BIGINT) AS h21,
       CAST(count(*) FILTER (WHERE hr = 22) AS BIGINT) AS h22,
       CAST(count(*) FILTER (WHERE hr = 23) AS BIGINT) AS h23
FROM counted GROUP BY day
