-- Row counts of the seven tables after one overwriting load.
select 'staging_events' as table_name, count(*) as row_count from play_log
union all select 'staging_songs', count(*) from song_catalog
union all select 'songplays', count(*) from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong'
union all select 'users', count(distinct user_id) from play_log
union all select 'songs', count(*) from song_catalog
union all select 'artists', count(*) from (select distinct artist_id from song_catalog)
union all select 'time', count(*) from (select distinct ts from play_log where page = 'NextSong')
