WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS name
    FROM staging_songs WHERE artist_id IS NOT NULL
), reachable(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reachable r JOIN credits a ON a.artist_id = r.other_id JOIN credits b ON b.name = a.name
)
SELECT r.artist_id, min(r.other_id) AS group_id, count(DISTINCT r.other_id) AS group_size,
       count(DISTINCT c.name) AS group_names
FROM reachable r JOIN credits c ON c.artist_id = r.other_id
GROUP BY r.artist_id
