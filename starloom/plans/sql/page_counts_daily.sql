-- Events and users per UTC day, page and auth state.
select cast(epoch_ms(ts) as date) as event_date, page, auth, count(*) as events, count(distinct user_id) as users
from play_log where ts is not null group by 1, 2, 3
