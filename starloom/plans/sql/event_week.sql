-- The week of each event in UTC.
select ts, epoch_ms(ts) as start_time, cast(weekofyear(epoch_ms(ts)) as int) as week from play_log
