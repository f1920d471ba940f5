WITH entered AS (
    SELECT user_id, min(ts) AS free_play_ts
    FROM staging_events WHERE page = 'NextSong' AND level = 'free' AND ts IS NOT NULL AND user_id <> ''
    GROUP BY user_id
), offered AS (
    SELECT *, (SELECT min(ts) FROM staging_events e
               WHERE e.user_id = f.user_id AND page = 'Upgrade' AND ts >= free_play_ts) AS offer_ts
    FROM entered f
), submitted AS (
    SELECT *, (SELECT min(ts) FROM staging_events e
               WHERE e.user_id = f.user_id AND page = 'Submit Upgrade' AND ts >= offer_ts) AS submit_ts
    FROM offered f
), paying AS (
    SELECT *, (SELECT min(ts) FROM staging_events e
               WHERE e.user_id = f.user_id AND page = 'NextSong' AND level = 'paid'
                 AND ts >= submit_ts) AS paid_play_ts
    FROM submitted f
)
SELECT *, list_count([free_play_ts, offer_ts, submit_ts, paid_play_ts])::INT AS stages_reached
FROM paying
