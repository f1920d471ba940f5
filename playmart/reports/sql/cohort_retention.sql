WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', make_timestamp(ts * 1000))::DATE AS monday
    FROM staging_events WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
), cohorts AS (
    SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_users
    FROM active GROUP BY user_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY 1, 2, 3
