SELECT ts AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, weekofyear(t)::INT AS week,
       month(t)::INT AS month, year(t)::INT AS year, (isodow(t) % 7)::INT AS weekday
FROM (SELECT DISTINCT ts, make_timestamp(ts * 1000) AS t FROM staging_events WHERE ts IS NOT NULL)
