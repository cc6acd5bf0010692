-- Each fact row with its user, song, artist and time attributes.
with fact as (
    select md5(coalesce(cast(p.user_id as varchar), '') || coalesce(s.song_id, '') || coalesce(cast(epoch_ms(p.ts) as varchar), '')) as songplay_id,
           epoch_ms(p.ts) as start_time, cast(p.user_id as varchar) as user_id, p.level, s.song_id, s.artist_id, p.file_path
    from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong'
),
users as (
    select cast(user_id as varchar) as user_id, first_name, last_name from (
        select *, row_number() over (partition by user_id order by ts desc nulls first, first_name desc nulls first,
               last_name desc nulls first, gender desc nulls first, level desc nulls first) as rn
        from play_log where user_id is not null) where rn = 1
),
artists as (select artist_id, max(artist_name) as name from song_catalog group by 1),
tm as (select distinct start_time, cast(hour(start_time) as int) as hour, cast(dayofweek(start_time) as varchar) as weekday from fact)
select f.songplay_id, f.start_time, f.user_id, f.song_id, f.artist_id, f.level, u.first_name, u.last_name,
       s.title, s.duration, a.name, t.hour, t.weekday
from fact f
left join users u on f.user_id = u.user_id
left join song_catalog s on f.song_id = s.song_id
left join artists a on f.artist_id = a.artist_id
left join tm t on f.start_time = t.start_time
