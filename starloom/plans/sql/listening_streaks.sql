-- Per user, the longest run of consecutive UTC days with a play (earliest run on ties).
with days as (
    select distinct user_id, cast(epoch_ms(ts) as date) as day
    from play_log where page = 'NextSong' and user_id is not null and ts is not null
), islands as (
    select user_id, day, day - cast(row_number() over (partition by user_id order by day) as int) as island from days
), runs as (
    select user_id, count(*) as days, min(day) as first_day, max(day) as last_day from islands group by user_id, island
)
select user_id, days as longest_streak_days, first_day, last_day from (
    select *, row_number() over (partition by user_id order by days desc, first_day asc) as rn from runs
) where rn = 1
