-- The day of each event in UTC.
select ts, epoch_ms(ts) as start_time, cast(day(epoch_ms(ts)) as int) as day from play_log
