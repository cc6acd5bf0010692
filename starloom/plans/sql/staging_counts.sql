-- Staging row counts.
select 'staging_events' as table_name, count(*) as row_count from play_log
union all select 'staging_songs', count(*) from song_catalog
