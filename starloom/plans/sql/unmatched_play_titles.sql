-- Play titles equal to no catalogue title, with plays, users and near matches.
select song, count(*) as plays, count(distinct user_id) as users,
       exists (select 1 from song_catalog c where lower(trim(c.title)) = lower(trim(p.song))) as near_match
from play_log p
where page = 'NextSong' and song is not null
  and not exists (select 1 from song_catalog c where c.title = p.song)
group by song
