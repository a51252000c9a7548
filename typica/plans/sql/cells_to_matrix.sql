-- Current counter cells pivoted to one row per row key; invalid values count as absent.
WITH current AS (
  SELECT row_key, "column", arg_max(value, version) AS value, max(version) AS version
  FROM login_cells GROUP BY row_key, "column"
),
counters AS (
  SELECT decode(row_key) AS row_key, substr(decode("column"), 3) AS q,
         CASE WHEN regexp_full_match(try(decode(value)), '\s*[+-]?[0-9]+\s*')
              THEN try_cast(trim(regexp_extract(try(decode(value)), '[+-]?[0-9]+')) AS BIGINT) END AS v
  FROM current WHERE starts_with(decode("column"), 'c:')
)
SELECT row_key,
       max(CASE WHEN q = 'after_hours_logins' THEN v END) AS after_hours_logins,
       max(CASE WHEN q = 'distinct_hosts' THEN v END) AS distinct_hosts,
       max(CASE WHEN q = 'failed_logins' THEN v END) AS failed_logins,
       max(CASE WHEN q = 'logins' THEN v END) AS logins,
       max(CASE WHEN q = 'password_resets' THEN v END) AS password_resets,
       max(CASE WHEN q = 'vpn_logins' THEN v END) AS vpn_logins
FROM counters GROUP BY row_key
