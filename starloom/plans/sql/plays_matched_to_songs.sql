with plays as (
    select row_number() over () as play, * from play_log where page = 'NextSong'
), ranked as (
    select p.play, s.song_id, s.artist_id,
           coalesce(lower(trim(s.artist_name)) = lower(trim(p.artist)), false) as same_artist,
           row_number() over (partition by p.play order by
               coalesce(lower(trim(s.artist_name)) = lower(trim(p.artist)), false) desc,
               abs(s.duration - p.length) nulls last, s.song_id nulls last, s.artist_id nulls last) as place
    from plays p join song_catalog s on lower(trim(p.song)) = lower(trim(s.title))
)
select make_timestamp(p.ts * 1000) as start_time, p.user_id, p.session_id, p.song, p.artist, p.length,
       r.song_id, r.artist_id, r.same_artist
from plays p left join ranked r on r.play = p.play and r.place = 1
