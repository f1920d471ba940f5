WITH played AS (
    SELECT *, year(t)::INT AS year, month(t)::INT AS month, day(t)::INT AS day
    FROM (SELECT *, make_timestamp(ts * 1000) AS t FROM staging_events)
    WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT CASE grouping(year, month, day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, month, day, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT nullif(user_id, '')) AS listeners,
       coalesce(sum(length), 0)::DECIMAL(20, 5) AS seconds
FROM played
GROUP BY ROLLUP (year, month, day)
