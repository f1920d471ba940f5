SELECT event_id AS time_id, ts AS start_time, hour(t)::INT AS hour, day(t)::INT AS day,
       weekofyear(t)::INT AS week, month(t)::INT AS month, year(t)::INT AS year,
       (isodow(t) - 1)::INT AS weekday
FROM (SELECT *, make_timestamp(ts * 1000) AS t FROM staging_events)
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
