-- Key columns unchanged, every feature as a double.
SELECT Date, emp_id,
       CAST(logins AS DOUBLE) AS logins,
       CAST(failed_logins AS DOUBLE) AS failed_logins,
       CAST(vpn_logins AS DOUBLE) AS vpn_logins,
       CAST(after_hours_logins AS DOUBLE) AS after_hours_logins,
       CAST(distinct_hosts AS DOUBLE) AS distinct_hosts,
       CAST(password_resets AS DOUBLE) AS password_resets,
       CAST(session_minutes AS DOUBLE) AS session_minutes,
       CAST(mb_uploaded AS DOUBLE) AS mb_uploaded
FROM login_matrix
