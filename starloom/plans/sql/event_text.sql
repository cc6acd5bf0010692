-- Each event's user id and start time as text.
select cast(user_id as varchar) as user_id_text, cast(epoch_ms(ts) as varchar) as start_time_text from play_log
