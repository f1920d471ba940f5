WITH played AS (
    SELECT * FROM staging_events WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
), known AS (
    SELECT user_id, last(level ORDER BY user_key) AS level FROM dw_users GROUP BY user_id
), seen AS (
    SELECT user_id, last(level ORDER BY ts, event_id) AS level
    FROM played WHERE last_name IS NOT NULL GROUP BY user_id
), counted(table_name, rows_before, rows_added, rows_changed) AS (
    SELECT 'users', (SELECT count(*) FROM known),
           (SELECT count(*) FROM seen ANTI JOIN known USING (user_id)),
           (SELECT count(*) FROM seen JOIN known USING (user_id)
            WHERE seen.level IS DISTINCT FROM known.level)
    UNION ALL SELECT 'songs', (SELECT count(*) FROM dw_songs),
        (SELECT count(DISTINCT song_id) FROM staging_songs ANTI JOIN dw_songs USING (song_id)), 0
    UNION ALL SELECT 'artists', (SELECT count(*) FROM dw_artists),
        (SELECT count(DISTINCT artist_id) FROM staging_songs ANTI JOIN dw_artists USING (artist_id)), 0
    UNION ALL SELECT 'time', (SELECT count(*) FROM dw_time), (SELECT count(*) FROM played), 0
    UNION ALL SELECT 'songplays', (SELECT count(*) FROM dw_songplays), (SELECT count(*) FROM played), 0
)
SELECT *, rows_before + rows_added AS rows_after FROM counted
