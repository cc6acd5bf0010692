-- Plays and distinct listening users per UTC hour of day.
select cast(hour(epoch_ms(ts)) as int) as hour, count(*) as plays, count(distinct user_id) as users
from play_log where page = 'NextSong' and ts is not null group by 1
