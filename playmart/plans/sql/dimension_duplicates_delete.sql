SELECT 'artists' AS table_name, artist_id AS id, name, location, latitude, longitude
FROM dw_artists
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_key DESC) = 1
UNION ALL BY NAME
SELECT 'users' AS table_name, user_id AS id, first_name, last_name, gender, level
FROM dw_users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_key DESC) = 1
