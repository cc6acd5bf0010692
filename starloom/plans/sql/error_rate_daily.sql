-- Share of events per UTC day with status 400 or above.
select cast(epoch_ms(ts) as date) as event_date, count(*) as events,
       count(*) filter (where status >= 400) as errors,
       (count(*) filter (where status >= 400)) / count(*) as error_rate
from play_log where ts is not null and status is not null group by 1
