-- Active users, listening users and events per UTC day.
select cast(epoch_ms(ts) as date) as activity_date, count(distinct user_id) as active_users,
       count(distinct case when page = 'NextSong' then user_id end) as listening_users, count(*) as events
from play_log where user_id is not null and ts is not null group by 1
