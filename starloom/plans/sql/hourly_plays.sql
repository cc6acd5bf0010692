-- Plays and distinct users per UTC clock hour.
select date_trunc('hour', epoch_ms(ts)) as window_start, count(*) as plays, count(distinct user_id) as users
from play_log where page = 'NextSong' and ts is not null group by 1
