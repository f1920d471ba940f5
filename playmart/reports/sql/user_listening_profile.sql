WITH played AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, artist) AS artist_plays
    FROM staging_events WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
)
SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
       count(DISTINCT make_timestamp(ts * 1000)::DATE) AS active_days,
       count(DISTINCT (artist, song)) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS tracks,
       coalesce(sum(length), 0)::DECIMAL(20, 5) AS seconds,
       min(ts) AS first_ts, max(ts) AS last_ts,
       first(artist ORDER BY artist_plays DESC, artist) FILTER (artist IS NOT NULL) AS top_artist
FROM played
GROUP BY user_id
