-- Fact rows whose non-NULL key has no row in its dimension.
with fact as (
    select md5(coalesce(cast(p.user_id as varchar), '') || coalesce(s.song_id, '') || coalesce(cast(epoch_ms(p.ts) as varchar), '')) as songplay_id,
           epoch_ms(p.ts) as start_time, cast(p.user_id as varchar) as user_id, p.level, s.song_id, s.artist_id, p.file_path
    from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong'
),
users as (select distinct cast(user_id as varchar) as user_id from play_log where user_id is not null),
tm as (select distinct start_time from fact)
select 'user_id' as fk, songplay_id, user_id as key_value from fact f
 where user_id is not null and not exists (select 1 from users u where u.user_id = f.user_id)
union all
select 'song_id', songplay_id, song_id from fact f
 where song_id is not null and not exists (select 1 from song_catalog s where s.song_id = f.song_id)
union all
select 'artist_id', songplay_id, artist_id from fact f
 where artist_id is not null and not exists (select 1 from song_catalog s where s.artist_id = f.artist_id)
union all
select 'start_time', songplay_id, cast(start_time as varchar) from fact f
 where start_time is not null and not exists (select 1 from tm where tm.start_time = f.start_time)
