-- The time dimension with one row per fact row.
with fact as (
    select epoch_ms(p.ts) as start_time
    from play_log p left join song_catalog s on p.song = s.title
    where p.page = 'NextSong'
)
select start_time, cast(hour(start_time) as int) as hour, cast(day(start_time) as int) as day,
       cast(weekofyear(start_time) as int) as week, cast(month(start_time) as int) as month,
       cast(year(start_time) as int) as year, cast(dayofweek(start_time) as varchar) as weekday
from fact
