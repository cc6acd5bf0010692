-- The weekday of each event in UTC as text, '0' for Sunday.
select ts, epoch_ms(ts) as start_time, cast(dayofweek(epoch_ms(ts)) as varchar) as weekday from play_log
