SELECT path, body FROM song_files WHERE contains(body, 'Clocks')
