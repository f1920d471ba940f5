WITH records AS (
    SELECT * FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
), tracks AS (
    SELECT artist, song, length, count(*) AS plays
    FROM staging_events WHERE page = 'NextSong' GROUP BY ALL
)
SELECT artist, song, length,
       CASE WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
            WHEN EXISTS (SELECT 1 FROM records WHERE artist_name = artist AND title = song)
                THEN 'length_differs'
            WHEN artist IN (SELECT artist_name FROM records) AND song IN (SELECT title FROM records)
                THEN 'not_paired'
            WHEN artist IN (SELECT artist_name FROM records) THEN 'title_unknown'
            WHEN song IN (SELECT title FROM records) THEN 'artist_unknown'
            ELSE 'both_unknown' END AS reason,
       plays
FROM tracks
WHERE NOT EXISTS (SELECT 1 FROM records WHERE artist_name = artist AND title = song AND duration = length)
