-- First five rows in key order, remaining columns in table order with nulls first.
SELECT * FROM login_matrix
ORDER BY Date NULLS FIRST, emp_id NULLS FIRST, logins NULLS FIRST, failed_logins NULLS FIRST, vpn_logins NULLS FIRST, after_hours_logins NULLS FIRST, distinct_hosts NULLS FIRST, password_resets NULLS FIRST, session_minutes NULLS FIRST, mb_uploaded NULLS FIRST
LIMIT 5
