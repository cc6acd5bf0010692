-- The 20 songs with most fact rows.
with fact as (
    select s.song_id from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong'
), counts as (
    select song_id, count(*) as plays from fact where song_id is not null group by 1
)
select cast(row_number() over (order by plays desc, song_id) as int) as rank, c.song_id,
       (select max(title) from song_catalog s where s.song_id = c.song_id) as title, plays
from counts c order by plays desc, song_id limit 20
