with states as (
    select user_id, ts, first_name, last_name, gender, level,
           row_number() over (partition by user_id, ts order by first_name desc nulls first, last_name desc nulls first,
                              gender desc nulls first, level desc nulls first) as place
    from play_log where user_id is not null and ts is not null
), steps as (
    select *, lag(row(first_name, last_name, gender, level)) over w as before, lag(ts) over w as ts_before
    from states where place = 1 window w as (partition by user_id order by ts)
), runs as (
    select * from steps where ts_before is null or row(first_name, last_name, gender, level) is distinct from before
)
select cast(user_id as varchar) as user_id, first_name, last_name, gender, level,
       make_timestamp(ts * 1000) as valid_from,
       make_timestamp(lead(ts) over (partition by user_id order by ts) * 1000) as valid_to
from runs
