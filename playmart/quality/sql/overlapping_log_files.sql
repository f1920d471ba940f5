SELECT path, count(*) AS lines, count(*) FILTER (origin < path) AS repeated_lines,
       min(origin) AS first_seen_in
FROM (
    SELECT path, min(path) OVER (PARTITION BY line) AS origin
    FROM log_lines WHERE regexp_matches(line, '\S')
)
GROUP BY path
HAVING repeated_lines > 0
