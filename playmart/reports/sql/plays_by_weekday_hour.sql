SELECT t.weekday, t.hour, u.gender, p.level, count(*) AS plays,
       count(DISTINCT nullif(p.user_id, '')) AS listeners
FROM dw_songplays p
LEFT JOIN (SELECT DISTINCT * FROM dw_time) t ON t.start_time = p.start_time
LEFT JOIN (SELECT user_id, last(gender ORDER BY user_key) AS gender FROM dw_users GROUP BY user_id) u
       ON u.user_id = p.user_id
GROUP BY ALL
