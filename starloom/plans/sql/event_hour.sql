-- The hour of each event in UTC.
select ts, epoch_ms(ts) as start_time, cast(hour(epoch_ms(ts)) as int) as hour from play_log
