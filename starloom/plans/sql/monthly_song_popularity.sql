-- Plays and listeners per UTC month and song in the fact.
with fact as (
    select epoch_ms(p.ts) as start_time, p.user_id, s.song_id
    from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong'
)
select cast(date_trunc('month', start_time) as date) as month_start, song_id, count(*) as plays,
       count(distinct user_id) as listeners
from fact where song_id is not null and start_time is not null group by 1, 2
