-- Each event's title with NULL as the empty string.
select song, coalesce(song, '') as song_or_empty from play_log
