-- Songs whose non-NULL artist id is missing from the artists dimension.
select song_id, artist_id from song_catalog s
where artist_id is not null and not exists (select 1 from song_catalog a where a.artist_id = s.artist_id)
