-- Row counts after two appending loads without a reset: staging doubles, and the
-- second run's builds read the doubled staging.
with pl2 as (select * from play_log union all select * from play_log),
sc2 as (select * from song_catalog union all select * from song_catalog)
select 'staging_events' as table_name, (select count(*) from pl2) as row_count
union all select 'staging_songs', (select count(*) from sc2)
union all select 'songplays',
    (select count(*) from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong')
  + (select count(*) from pl2 p left join sc2 s on p.song = s.title where p.page = 'NextSong')
union all select 'users', 2 * (select count(distinct user_id) from play_log)
union all select 'songs', 3 * (select count(*) from song_catalog)
union all select 'artists', 2 * (select count(*) from (select distinct artist_id from song_catalog))
union all select 'time', 2 * (select count(*) from (select distinct ts from play_log where page = 'NextSong'))
