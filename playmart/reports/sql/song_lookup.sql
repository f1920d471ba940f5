SELECT * FROM dw_songs WHERE song_id IN ('SOJWVWMY7E5D0C052F', 'SOKJFWWY7E5D0C014C')
