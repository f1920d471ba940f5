WITH ranked AS (
    SELECT location, artist_id, count(*) AS plays,
           row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id) AS place,
           count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
    FROM dw_songplays WHERE location IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY location, artist_id
)
SELECT location, place::INT AS chart_position, artist_id,
       (SELECT last(name ORDER BY artist_key) FROM dw_artists a WHERE a.artist_id = r.artist_id)
           AS artist_name,
       plays, share
FROM ranked r
WHERE place <= 5
