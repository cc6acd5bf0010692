-- Per user, sessions of distinct events closed by more than 30 minutes of silence.
with ev as (select distinct * from play_log where user_id is not null and ts is not null),
g as (
    select user_id, ts, page,
           case when ts - lag(ts) over (partition by user_id order by ts) <= 1800000 then 0 else 1 end as new
    from ev
),
s as (select *, sum(new) over (partition by user_id order by ts rows between unbounded preceding and current row) as sid from g)
select user_id, epoch_ms(min(ts)) as session_start, epoch_ms(max(ts) + 1800000) as session_end,
       count(*) as events, count(*) filter (where page = 'NextSong') as plays
from s group by user_id, sid
