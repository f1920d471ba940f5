WITH events AS (
    SELECT * EXCLUDE (file_date) FROM staging_events
), declared AS (
    SELECT 'staging_events' AS table_name, column_name, column_type FROM (DESCRIBE staging_events)
    WHERE column_name <> 'file_date'
    UNION ALL SELECT 'staging_songs', column_name, column_type FROM (DESCRIBE staging_songs)
), cells AS (
    SELECT 'staging_events' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_songs', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_songs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT d.table_name, d.column_name, c.column_name IS NOT NULL AS is_row, cell,
           CASE WHEN column_type = 'VARCHAR' THEN cell END AS words,
           CASE WHEN column_type <> 'VARCHAR' THEN cell::DOUBLE END AS amount
    FROM declared d
    LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
)
SELECT table_name, column_name,
       count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND cell IS NULL) AS null_rows,
       count(*) FILTER (words = '') AS empty_rows,
       count(*) FILTER (words <> trim(words, ' ')) AS padded_rows,
       max(strlen(words))::INTEGER AS max_bytes,
       min(amount) AS min_value,
       max(amount) AS max_value
FROM typed
GROUP BY table_name, column_name
