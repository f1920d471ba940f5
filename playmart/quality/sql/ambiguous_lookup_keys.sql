WITH records AS (
    SELECT * FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
), played AS (
    SELECT * FROM staging_events WHERE page = 'NextSong'
)
SELECT 'exact' AS kind, artist_name, title, duration, count(DISTINCT song_id) AS ids,
       min(song_id) AS least_id,
       (SELECT count(*) FROM played
        WHERE artist = artist_name AND song = title AND length = duration) AS plays
FROM records WHERE artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
GROUP BY artist_name, title, duration HAVING count(DISTINCT song_id) > 1
UNION ALL
SELECT 'name', artist_name, NULL, NULL, count(DISTINCT artist_id), min(artist_id),
       (SELECT count(*) FROM played WHERE artist = artist_name)
FROM records WHERE artist_name IS NOT NULL GROUP BY artist_name HAVING count(DISTINCT artist_id) > 1
UNION ALL
SELECT 'title', NULL, title, NULL, count(DISTINCT song_id), min(song_id),
       (SELECT count(*) FROM played WHERE song = title)
FROM records WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT song_id) > 1
