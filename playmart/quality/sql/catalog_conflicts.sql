WITH statements(entity, id, attribute, stated, stage_song_id) AS (
    SELECT 'song', song_id, unnest(['title', 'artist_id', 'year', 'duration']),
           unnest([title, artist_id, year::VARCHAR, duration::VARCHAR]), stage_song_id
    FROM staging_songs
    UNION ALL
    SELECT 'artist', artist_id,
           unnest(['artist_name', 'artist_location', 'artist_latitude', 'artist_longitude']),
           unnest([artist_name, artist_location,
                   if(artist_latitude = 0, '0', artist_latitude::VARCHAR),
                   if(artist_longitude = 0, '0', artist_longitude::VARCHAR)]),
           stage_song_id
    FROM staging_songs
), with_first AS (
    SELECT *, first_value(stated) OVER (PARTITION BY entity, id, attribute ORDER BY stage_song_id) AS kept
    FROM statements WHERE id IS NOT NULL
)
SELECT entity, id, attribute, count(*) AS records, count(DISTINCT [stated]) AS distinct_values,
       count(*) FILTER (stated IS DISTINCT FROM kept) AS differing_records
FROM with_first
GROUP BY entity, id, attribute
HAVING distinct_values > 1
