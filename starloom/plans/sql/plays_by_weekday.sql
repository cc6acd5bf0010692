-- Plays per UTC weekday, '0' is Sunday.
select cast(dayofweek(epoch_ms(ts)) as varchar) as weekday, count(*) as plays
from play_log where page = 'NextSong' and ts is not null group by 1
