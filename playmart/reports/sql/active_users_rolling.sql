WITH active AS (
    SELECT *, min(d) OVER (PARTITION BY user_id) AS first_day
    FROM (
        SELECT DISTINCT user_id, make_timestamp(ts * 1000)::DATE AS d
        FROM staging_events WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
    )
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_users,
       count(DISTINCT user_id) FILTER (d = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (d > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT d AS activity_date FROM active)
JOIN active ON d BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
