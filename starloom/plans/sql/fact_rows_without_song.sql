-- Fact rows with no song id.
with fact as (select md5(coalesce(cast(p.user_id as varchar), '') || coalesce(s.song_id, '') || coalesce(cast(epoch_ms(p.ts) as varchar), '')) as songplay_id,
           epoch_ms(p.ts) as start_time, cast(p.user_id as varchar) as user_id, p.level, s.song_id, s.artist_id
    from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong')
select song_id from fact where song_id is null
