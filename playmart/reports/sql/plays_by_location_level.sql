SELECT location, level, count(*) FILTER (level IS NOT NULL) AS plays
FROM dw_songplays
GROUP BY ALL
ORDER BY level DESC NULLS FIRST, location NULLS FIRST
