-- The users dimension's rows, stored sorted.
select count(distinct user_id) as row_count, true as sorted from play_log
