WITH songs AS (
    SELECT * FROM staging_songs WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY stage_song_id) = 1
), artists AS (
    SELECT * FROM staging_songs WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY stage_song_id) = 1
), credited AS (
    SELECT s.song_id, s.artist_id, s.title, s.duration, a.artist_name
    FROM songs s JOIN artists a ON a.artist_id = s.artist_id
)
SELECT e.event_id, e.ts AS start_time, e.user_id, e.level, c.song_id, c.artist_id,
       e.session_id, e.location, e.user_agent
FROM staging_events e
LEFT JOIN credited c ON c.artist_name = e.artist AND c.title = e.song AND c.duration = e.length
WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY c.song_id) = 1
