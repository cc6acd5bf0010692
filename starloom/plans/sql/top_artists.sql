-- The 20 artists with most fact rows, with listeners and dimension name.
with fact as (
    select p.user_id, s.artist_id from play_log p left join song_catalog s on p.song = s.title
    where p.page = 'NextSong'
), counts as (
    select artist_id, count(*) as plays, count(distinct user_id) as listeners
    from fact where artist_id is not null group by 1
)
select cast(row_number() over (order by plays desc, artist_id) as int) as rank, c.artist_id,
       (select max(artist_name) from song_catalog s where s.artist_id = c.artist_id) as name, plays, listeners
from counts c order by plays desc, artist_id limit 20
