SELECT event_id,
       (SELECT coalesce(max(songplay_id), 0) FROM dw_songplays)
           + row_number() OVER (ORDER BY ts, event_id) AS songplay_id,
       ts AS start_time
FROM staging_events
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
