WITH split AS (
    SELECT *, string_split(path, '/') AS parts FROM song_files
), under AS (
    SELECT *, unnest(range(1, len(parts))) AS depth FROM split
)
SELECT array_to_string(parts[1:depth], '/') || '/' AS folder,
       count(*) AS files,
       count(*) FILTER (ends_with(path, '.json')) AS json_files,
       sum(strlen(body))::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM under
GROUP BY 1
