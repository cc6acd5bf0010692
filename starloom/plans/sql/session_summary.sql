-- Per (session, user): span, events, plays, distinct songs, exact repeated rows once.
select session_id, user_id, epoch_ms(min(ts)) as started_at, epoch_ms(max(ts)) as ended_at,
       count(*) as events, count(*) filter (where page = 'NextSong') as plays,
       count(distinct case when page = 'NextSong' then song end) as distinct_songs
from (select distinct * from play_log where session_id is not null) group by 1, 2
