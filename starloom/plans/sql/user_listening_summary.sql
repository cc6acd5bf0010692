-- Per identified user: plays, distinct songs, first and last play, paid share.
select user_id, count(*) as plays, count(distinct song) as distinct_songs,
       epoch_ms(min(ts)) as first_play, epoch_ms(max(ts)) as last_play,
       (count(*) filter (where lower(trim(level)) = 'paid')) / count(*) as paid_share
from play_log where page = 'NextSong' and user_id is not null group by 1
