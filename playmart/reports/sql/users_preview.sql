SELECT * FROM dw_users ORDER BY user_key LIMIT 5
