WITH records AS (
    SELECT * FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
), matched AS (
    SELECT location, level,
           EXISTS (SELECT 1 FROM records
                   WHERE artist_name = e.artist AND title = e.song AND duration = e.length) AS is_exact,
           (SELECT count(DISTINCT artist_id) FROM records WHERE artist_name = e.artist) AS artists,
           (SELECT count(DISTINCT song_id) FROM records WHERE title = e.song) AS songs
    FROM staging_events e WHERE page = 'NextSong'
)
SELECT location, level, count(*) AS plays, count(*) FILTER (is_exact) AS exact_resolved,
       count(*) FILTER (artists > 0 AND songs > 0) AS loose_resolved,
       sum(greatest(artists, 1) * greatest(songs, 1))::BIGINT AS loose_rows
FROM matched
GROUP BY location, level
