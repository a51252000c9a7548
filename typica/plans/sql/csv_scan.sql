-- The export read back from CSV equals the table, with emp_id as bigint.
SELECT Date, CAST(emp_id AS BIGINT) AS emp_id, logins, failed_logins, vpn_logins, after_hours_logins,
       distinct_hosts, password_resets, session_minutes, mb_uploaded
FROM login_matrix
