-- Rows without a real YYYY-MM-DD date, or with a null feature (the first one named).
SELECT Date, emp_id,
  CASE WHEN NOT coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND strftime(try_strptime(Date, '%Y-%m-%d'), '%Y-%m-%d') = Date, false) THEN 'bad_date'
       WHEN logins IS NULL THEN 'null:logins'
       WHEN failed_logins IS NULL THEN 'null:failed_logins'
       WHEN vpn_logins IS NULL THEN 'null:vpn_logins'
       WHEN after_hours_logins IS NULL THEN 'null:after_hours_logins'
       WHEN distinct_hosts IS NULL THEN 'null:distinct_hosts'
       WHEN password_resets IS NULL THEN 'null:password_resets'
       WHEN session_minutes IS NULL THEN 'null:session_minutes'
       WHEN mb_uploaded IS NULL THEN 'null:mb_uploaded'
  END AS reason
FROM login_matrix
WHERE NOT coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND strftime(try_strptime(Date, '%Y-%m-%d'), '%Y-%m-%d') = Date, false)
   OR logins IS NULL OR failed_logins IS NULL OR vpn_logins IS NULL OR after_hours_logins IS NULL OR distinct_hosts IS NULL OR password_resets IS NULL OR session_minutes IS NULL OR mb_uploaded IS NULL
