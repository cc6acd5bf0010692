-- Every staged event with its UTC start time.
select artist, auth, first_name, gender, item_in_session, last_name, length, level, location, method, page, registration, session_id, song, status, ts, user_agent, user_id, epoch_ms(ts) as start_time from play_log
