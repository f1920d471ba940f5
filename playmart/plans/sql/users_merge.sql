WITH known AS (
    SELECT * FROM dw_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_key DESC) = 1
), seen AS (
    SELECT user_id,
           first(first_name ORDER BY ts, event_id) AS first_name,
           first(last_name ORDER BY ts, event_id) AS last_name,
           first(gender ORDER BY ts, event_id) AS gender,
           last(level ORDER BY ts, event_id) AS level
    FROM staging_events
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL AND last_name IS NOT NULL
    GROUP BY user_id
)
SELECT k.user_id, k.first_name, k.last_name, k.gender,
       if(s.user_id IS NULL, k.level, s.level) AS level,
       if(s.user_id IS NOT NULL AND s.level IS DISTINCT FROM k.level, 'updated', 'unchanged') AS action
FROM known k LEFT JOIN seen s ON s.user_id = k.user_id
UNION ALL
SELECT *, 'inserted' FROM seen ANTI JOIN known USING (user_id)
