-- Each event's instant as a UTC timestamp.
select ts, epoch_ms(ts) as start_time from play_log
