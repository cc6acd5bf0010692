-- The ten key checks on the star built from the staged tables.
with fact as (
    select md5(coalesce(cast(p.user_id as varchar), '') || coalesce(s.song_id, '') || coalesce(cast(epoch_ms(p.ts) as varchar), '')) as songplay_id,
           epoch_ms(p.ts) as start_time, cast(p.user_id as varchar) as user_id, p.level, s.song_id, s.artist_id, p.file_path
    from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong'
),
users as (select distinct cast(user_id as varchar) as user_id from play_log where user_id is not null),
artists as (select distinct artist_id from song_catalog),
tm as (select distinct start_time from fact),
keys as (
    select 'songplays' as table_name, songplay_id as k from fact
    union all select 'users', user_id from users
    union all select 'songs', song_id from song_catalog
    union all select 'artists', artist_id from artists
    union all select 'time', cast(start_time as varchar) from tm
),
per_key as (select table_name, k, count(*) as n from keys group by 1, 2),
t as (select * from (values ('songplays'), ('users'), ('songs'), ('artists'), ('time')) v(table_name))
select t.table_name, c.check, c.violations, c.violations = 0 as passed from t,
lateral (
    select 'id uniqueness' as check, (select count(*) from per_key p where p.table_name = t.table_name and p.n > 1) as violations
    union all
    select 'id not null', (select coalesce(sum(n), 0) from per_key p where p.table_name = t.table_name and p.k is null)
) c
