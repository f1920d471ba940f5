WITH marked AS (
    SELECT user_id, ts, event_id, level,
           level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS changed
    FROM staging_events WHERE ts IS NOT NULL AND level IS NOT NULL AND user_id <> ''
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY user_id ORDER BY ts, event_id)::INT AS version
    FROM marked
)
SELECT user_id, version, level, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, count(*) AS events
FROM numbered
GROUP BY user_id, version, level
