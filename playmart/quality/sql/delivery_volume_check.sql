WITH delivered AS (
    SELECT file_date, count(*) AS n,
           count(*) FILTER (file_date > make_timestamp(ts * 1000)::DATE) AS late
    FROM staging_events GROUP BY file_date
), calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM delivered
), compared AS (
    SELECT file_date, coalesce(n, 0) AS delivered_rows, coalesce(late, 0) AS late_rows,
           median(n) OVER (ORDER BY file_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM calendar LEFT JOIN delivered USING (file_date)
)
SELECT *, CASE WHEN delivered_rows = 0 THEN 'missing'
               WHEN usual_rows IS NULL THEN 'no_baseline'
               WHEN delivered_rows * 2 < usual_rows THEN 'low'
               WHEN delivered_rows > usual_rows * 2 THEN 'high'
               ELSE 'ok' END AS status
FROM compared
