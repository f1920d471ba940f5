WITH names AS (
    SELECT artist_id, max(artist_name) AS artist
    FROM staging_songs WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY artist_id
), versions AS (
    SELECT DISTINCT song_id, title AS song, artist_id AS credited_id, year, duration
    FROM staging_songs WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
), fact AS (
    SELECT DISTINCT ts, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM staging_events LEFT JOIN names USING (artist) LEFT JOIN versions USING (song)
    WHERE page = 'NextSong' AND ts IS NOT NULL AND session_id IS NOT NULL
)
SELECT 'users' AS table_name, count(DISTINCT user_id) AS row_count FROM staging_events
UNION ALL SELECT 'time', count(DISTINCT ts) FROM staging_events
UNION ALL SELECT 'artists', count(*) FROM names
UNION ALL SELECT 'songs', count(*) FROM versions
UNION ALL SELECT 'songplays', count(*) FROM fact
