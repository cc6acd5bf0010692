-- Plays, logged-out plays and their share per UTC day.
select cast(epoch_ms(ts) as date) as play_date, count(*) as plays,
       count(*) filter (where user_id is null) as anonymous_plays,
       (count(*) filter (where user_id is null)) / count(*) as share
from play_log where page = 'NextSong' and ts is not null group by 1
