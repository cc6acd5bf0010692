-- Per log file: plays, matched plays, expected and built fact rows.
with fact as (
    select md5(coalesce(cast(p.user_id as varchar), '') || coalesce(s.song_id, '') || coalesce(cast(epoch_ms(p.ts) as varchar), '')) as songplay_id,
           epoch_ms(p.ts) as start_time, cast(p.user_id as varchar) as user_id, p.level, s.song_id, s.artist_id, p.file_path
    from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong'
),
rec as (select title, count(*) as records from song_catalog where title is not null group by 1),
exp as (
    select p.file_path, count(*) as plays, count(r.records) as matched_plays,
           sum(coalesce(r.records, 1)) as expected_rows
    from play_log p left join rec r on p.song = r.title where p.page = 'NextSong' group by 1
),
act as (select file_path, count(*) as fact_rows from fact group by 1)
select e.file_path, e.plays, e.matched_plays, cast(e.expected_rows as bigint) as expected_rows,
       coalesce(a.fact_rows, 0) as fact_rows, coalesce(a.fact_rows, 0) = e.expected_rows as balanced
from exp e left join act a on e.file_path = a.file_path
