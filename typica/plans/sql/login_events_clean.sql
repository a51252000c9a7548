-- One row per event_id (earliest ingest_ts copy) with a known employee and type, type normalised.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY ingest_ts, emp_id NULLS FIRST, user_name NULLS FIRST, event_ts NULLS FIRST,
                                        event_type NULLS FIRST, channel NULLS FIRST, host NULLS FIRST,
                                        src_ip NULLS FIRST, user_agent NULLS FIRST, session_id NULLS FIRST,
                                        detail NULLS FIRST) AS rn
  FROM login_events
)
SELECT event_id, emp_id, user_name, event_ts, ingest_ts, lower(trim(event_type)) AS event_type, channel, host,
       src_ip, user_agent, session_id, detail
FROM ranked
WHERE rn = 1 AND emp_id IS NOT NULL
  AND lower(trim(event_type)) IN ('login', 'login_failed', 'logout', 'mfa_challenge', 'password_reset')
