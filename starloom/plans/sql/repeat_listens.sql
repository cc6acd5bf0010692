-- Users playing one title at least three times in a UTC day, exact repeated rows once.
select user_id, cast(epoch_ms(ts) as date) as play_date, song, count(*) as plays
from (select distinct * from play_log
      where page = 'NextSong' and user_id is not null and song is not null and ts is not null)
group by 1, 2, 3 having count(*) >= 3
