SELECT event_date,
       count(*) FILTER (file_date <= event_date) AS on_time_rows,
       count(*) FILTER (file_date > event_date) AS late_rows,
       count(*) AS total_rows,
       greatest(max(file_date - event_date), 0)::INT AS max_days_late
FROM (SELECT file_date, make_timestamp(ts * 1000)::DATE AS event_date FROM staging_events)
WHERE event_date IS NOT NULL
GROUP BY event_date
