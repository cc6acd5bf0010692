-- The month of each event in UTC.
select ts, epoch_ms(ts) as start_time, cast(month(epoch_ms(ts)) as int) as month from play_log
