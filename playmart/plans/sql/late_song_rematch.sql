SELECT e.event_id, e.ts AS start_time, r.song_id, r.artist_id
FROM staging_events e
JOIN staging_songs r ON r.artist_name = e.artist AND r.title = e.song AND r.duration = e.length
WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.user_id IS NOT NULL
  AND r.song_id IS NOT NULL AND r.artist_id IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM dw_songs s JOIN dw_artists a ON a.artist_id = s.artist_id
      WHERE a.name = e.artist AND s.title = e.song AND s.duration = e.length
  )
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY r.stage_song_id) = 1
