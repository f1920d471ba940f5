WITH around AS (
    SELECT *,
           lag(nullif(user_id, '') IGNORE NULLS) OVER in_session AS earlier,
           lead(nullif(user_id, '') IGNORE NULLS) OVER in_session AS later
    FROM staging_events WHERE session_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_session AS (PARTITION BY session_id ORDER BY ts, event_id)
)
SELECT event_id, session_id, page, coalesce(earlier, later) AS attributed_user_id,
       CASE WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later'
            ELSE 'none' END AS basis
FROM around
WHERE coalesce(user_id, '') = ''
