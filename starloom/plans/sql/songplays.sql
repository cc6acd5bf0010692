-- The songplays fact: each play joined to every catalogue record of the same title.
with plays as (
    select * from play_log where page = 'NextSong'
), joined as (
    select epoch_ms(p.ts) as start_time, cast(p.user_id as varchar) as user_id, p.level,
           s.song_id, s.artist_id, cast(p.session_id as varchar) as session_id, p.location, p.user_agent
    from plays p left join song_catalog s on p.song = s.title
)
select md5(coalesce(user_id, '') || coalesce(song_id, '') || coalesce(cast(start_time as varchar), '')) as songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
from joined
