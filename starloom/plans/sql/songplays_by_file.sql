-- The songplays fact with the log file of each play.
select md5(coalesce(cast(p.user_id as varchar), '') || coalesce(s.song_id, '') || coalesce(cast(epoch_ms(p.ts) as varchar), '')) as songplay_id,
       epoch_ms(p.ts) as start_time, cast(p.user_id as varchar) as user_id, p.level, s.song_id, s.artist_id,
       cast(p.session_id as varchar) as session_id, p.location, p.user_agent, p.file_path
from play_log p left join song_catalog s on p.song = s.title
where p.page = 'NextSong'
