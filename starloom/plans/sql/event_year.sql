-- The year of each event in UTC.
select ts, epoch_ms(ts) as start_time, cast(year(epoch_ms(ts)) as int) as year from play_log
