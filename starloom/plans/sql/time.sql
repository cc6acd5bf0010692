-- The time dimension: distinct play instants with their UTC calendar parts.
select start_time, cast(hour(start_time) as int) as hour, cast(day(start_time) as int) as day,
       cast(weekofyear(start_time) as int) as week, cast(month(start_time) as int) as month,
       cast(year(start_time) as int) as year, cast(dayofweek(start_time) as varchar) as weekday
from (select distinct epoch_ms(ts) as start_time from play_log where page = 'NextSong')
