WITH findings(check_name, subject, violations) AS (
    SELECT 'no_duplicates', 'users', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dw_users GROUP BY user_id)
    UNION ALL SELECT 'no_duplicates', 'songs', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dw_songs GROUP BY song_id)
    UNION ALL SELECT 'no_duplicates', 'artists', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dw_artists GROUP BY artist_id)
    UNION ALL SELECT 'no_duplicates', 'time', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dw_time GROUP BY start_time)
    UNION ALL SELECT 'foreign_key', 'users', count(user_id)
    FROM dw_songplays ANTI JOIN dw_users USING (user_id)
    UNION ALL SELECT 'foreign_key', 'songs', count(song_id)
    FROM dw_songplays ANTI JOIN dw_songs USING (song_id)
    UNION ALL SELECT 'foreign_key', 'artists', count(artist_id)
    FROM dw_songplays ANTI JOIN dw_artists USING (artist_id)
    UNION ALL SELECT 'foreign_key', 'time', count(start_time)
    FROM dw_songplays ANTI JOIN dw_time USING (start_time)
    UNION ALL SELECT 'completeness', 'users',
        abs(count(DISTINCT user_id) - (SELECT count(*) FROM dw_users)) FROM staging_events
    UNION ALL SELECT 'completeness', 'songs',
        abs(count(DISTINCT song_id) - (SELECT count(*) FROM dw_songs)) FROM staging_songs
    UNION ALL SELECT 'completeness', 'artists',
        abs(count(DISTINCT artist_id) - (SELECT count(*) FROM dw_artists)) FROM staging_songs
    UNION ALL SELECT 'resolved', 'songplays', (count(song_id || artist_id) = 0)::BIGINT
    FROM dw_songplays
)
SELECT *, violations = 0 AS passed FROM findings
