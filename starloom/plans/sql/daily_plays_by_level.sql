-- Plays and users per UTC day and normalised level.
select cast(epoch_ms(ts) as date) as play_date, lower(trim(level)) as level, count(*) as plays,
       count(distinct user_id) as users
from play_log where page = 'NextSong' and ts is not null group by 1, 2
