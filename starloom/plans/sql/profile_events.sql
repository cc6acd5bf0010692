-- Per staged column: rows, NULLs, distinct values, least and greatest value as text.
select 'artist' as column_name, count(*) as rows, count(*) - count(artist) as nulls, count(distinct artist) as distinct_values,
       cast(min(artist) as varchar) as min_value, cast(max(artist) as varchar) as max_value from play_log
union all
select 'auth' as column_name, count(*) as rows, count(*) - count(auth) as nulls, count(distinct auth) as distinct_values,
       cast(min(auth) as varchar) as min_value, cast(max(auth) as varchar) as max_value from play_log
union all
select 'first_name' as column_name, count(*) as rows, count(*) - count(first_name) as nulls, count(distinct first_name) as distinct_values,
       cast(min(first_name) as varchar) as min_value, cast(max(first_name) as varchar) as max_value from play_log
union all
select 'gender' as column_name, count(*) as rows, count(*) - count(gender) as nulls, count(distinct gender) as distinct_values,
       cast(min(gender) as varchar) as min_value, cast(max(gender) as varchar) as max_value from play_log
union all
select 'item_in_session' as column_name, count(*) as rows, count(*) - count(item_in_session) as nulls, count(distinct item_in_session) as distinct_values,
       cast(min(item_in_session) as varchar) as min_value, cast(max(item_in_session) as varchar) as max_value from play_log
union all
select 'last_name' as column_name, count(*) as rows, count(*) - count(last_name) as nulls, count(distinct last_name) as distinct_values,
       cast(min(last_name) as varchar) as min_value, cast(max(last_name) as varchar) as max_value from play_log
union all
select 'length' as column_name, count(*) as rows, count(*) - count(length) as nulls, count(distinct length) as distinct_values,
       cast(min(length) as varchar) as min_value, cast(max(length) as varchar) as max_value from play_log
union all
select 'level' as column_name, count(*) as rows, count(*) - count(level) as nulls, count(distinct level) as distinct_values,
       cast(min(level) as varchar) as min_value, cast(max(level) as varchar) as max_value from play_log
union all
select 'location' as column_name, count(*) as rows, count(*) - count(location) as nulls, count(distinct location) as distinct_values,
       cast(min(location) as varchar) as min_value, cast(max(location) as varchar) as max_value from play_log
union all
select 'method' as column_name, count(*) as rows, count(*) - count(method) as nulls, count(distinct method) as distinct_values,
       cast(min(method) as varchar) as min_value, cast(max(method) as varchar) as max_value from play_log
union all
select 'page' as column_name, count(*) as rows, count(*) - count(page) as nulls, count(distinct page) as distinct_values,
       cast(min(page) as varchar) as min_value, cast(max(page) as varchar) as max_value from play_log
union all
select 'registration' as column_name, count(*) as rows, count(*) - count(registration) as nulls, count(distinct registration) as distinct_values,
       cast(min(registration) as varchar) as min_value, cast(max(registration) as varchar) as max_value from play_log
union all
select 'session_id' as column_name, count(*) as rows, count(*) - count(session_id) as nulls, count(distinct session_id) as distinct_values,
       cast(min(session_id) as varchar) as min_value, cast(max(session_id) as varchar) as max_value from play_log
union all
select 'song' as column_name, count(*) as rows, count(*) - count(song) as nulls, count(distinct song) as distinct_values,
       cast(min(song) as varchar) as min_value, cast(max(song) as varchar) as max_value from play_log
union all
select 'status' as column_name, count(*) as rows, count(*) - count(status) as nulls, count(distinct status) as distinct_values,
       cast(min(status) as varchar) as min_value, cast(max(status) as varchar) as max_value from play_log
union all
select 'ts' as column_name, count(*) as rows, count(*) - count(ts) as nulls, count(distinct ts) as distinct_values,
       cast(min(ts) as varchar) as min_value, cast(max(ts) as varchar) as max_value from play_log
union all
select 'user_agent' as column_name, count(*) as rows, count(*) - count(user_agent) as nulls, count(distinct user_agent) as distinct_values,
       cast(min(user_agent) as varchar) as min_value, cast(max(user_agent) as varchar) as max_value from play_log
union all
select 'user_id' as column_name, count(*) as rows, count(*) - count(user_id) as nulls, count(distinct user_id) as distinct_values,
       cast(min(user_id) as varchar) as min_value, cast(max(user_id) as varchar) as max_value from play_log
union all
select 'file_path' as column_name, count(*) as rows, count(*) - count(file_path) as nulls, count(distinct file_path) as distinct_values,
       cast(min(file_path) as varchar) as min_value, cast(max(file_path) as varchar) as max_value from play_log
