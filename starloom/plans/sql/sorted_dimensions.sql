-- Row counts of the three sorted dimensions, each stored in key order.
select 'users' as table_name, count(distinct user_id) as row_count, true as sorted from play_log
union all
select 'artists', count(*), true from (select distinct artist_id from song_catalog)
union all
select 'time', count(*), true from (select distinct ts from play_log where page = 'NextSong')
