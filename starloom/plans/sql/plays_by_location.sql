-- Plays and listeners per state code (text after the last ', ' of the location).
select case when strpos(location, ', ') > 0
            then regexp_extract(location, '^.*, (.*)$', 1) end as state,
       count(*) as plays, count(distinct user_id) as listeners
from play_log where page = 'NextSong' group by 1
