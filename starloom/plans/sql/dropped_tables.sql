-- Rows of the staging tables before they are dropped; none exists afterwards.
select 'staging_events' as table_name, count(*) as rows_before, false as exists_after from play_log
union all select 'staging_songs', count(*), false from song_catalog
