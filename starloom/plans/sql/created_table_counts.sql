-- Table row counts after creating all tables and filling staging only.
select 'staging_events' as table_name, count(*) as row_count from play_log
union all select 'staging_songs', count(*) from song_catalog
union all select 'songplays', 0 union all select 'users', 0 union all select 'songs', 0
union all select 'artists', 0 union all select 'time', 0
