WITH known AS (
    SELECT 'log' AS feed, unnest([
        'artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level',
        'location', 'method', 'page', 'registration', 'sessionId', 'song', 'status', 'ts',
        'userAgent', 'userId']) AS name
    UNION ALL
    SELECT 'song', unnest([
        'num_songs', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location',
        'artist_name', 'song_id', 'title', 'duration', 'year'])
), records AS (
    SELECT 'log' AS feed, path, line AS raw FROM log_lines
    UNION ALL SELECT 'song', path, body FROM song_files
), used AS (
    SELECT feed, path,
           unnest(list_distinct(json_keys(CASE WHEN json_valid(raw) THEN raw END))) AS json_key
    FROM records
)
SELECT u.feed, u.json_key, count(*) AS records, min(u.path) AS first_path, alike.name AS resembles
FROM used u
LEFT JOIN known alike ON alike.feed = u.feed
    AND lower(replace(alike.name, '_', '')) = lower(translate(u.json_key, '_- ', ''))
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.feed = u.feed AND k.name = u.json_key)
GROUP BY u.feed, u.json_key, alike.name
