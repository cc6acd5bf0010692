-- Fact rows whose user is not currently on the paid level.
with fact as (select md5(coalesce(cast(p.user_id as varchar), '') || coalesce(s.song_id, '') || coalesce(cast(epoch_ms(p.ts) as varchar), '')) as songplay_id,
           epoch_ms(p.ts) as start_time, cast(p.user_id as varchar) as user_id, p.level, s.song_id, s.artist_id
    from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong'), users as (select cast(user_id as varchar) as user_id, first_name, last_name, gender, level from (
        select *, row_number() over (partition by user_id order by ts desc nulls first, first_name desc nulls first,
               last_name desc nulls first, gender desc nulls first, level desc nulls first) as rn
        from play_log where user_id is not null) where rn = 1)
select songplay_id, user_id, level from fact f
where user_id is not null and not exists (select 1 from users u where u.level = 'paid' and u.user_id = f.user_id)
