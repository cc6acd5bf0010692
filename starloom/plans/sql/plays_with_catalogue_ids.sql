-- Each play with the ids of every catalogue record of the same title.
select p.artist, p.auth, p.first_name, p.gender, p.item_in_session, p.last_name, p.length, p.level, p.location, p.method, p.page,
       p.registration, p.session_id, p.song, p.status, p.ts, p.user_agent, p.user_id, s.song_id, s.artist_id
from play_log p left join song_catalog s on p.song = s.title where p.page = 'NextSong'
