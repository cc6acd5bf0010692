-- The songs dimension: every catalogue record.
select song_id, title, artist_id, year, duration from song_catalog
