-- The users dimension after merging the log's latest user states into user_dim.
with log_side as (
    select cast(user_id as varchar) as user_id, first_name, last_name, gender, level
    from (
        select *, row_number() over (
            partition by user_id
            order by ts desc nulls first, first_name desc nulls first, last_name desc nulls first,
                     gender desc nulls first, level desc nulls first) as rn
        from play_log where user_id is not null
    ) where rn = 1
), dim_side as (
    select user_id, first_name, last_name, gender, level
    from (
        select *, row_number() over (
            partition by user_id
            order by first_name desc nulls first, last_name desc nulls first,
                     gender desc nulls first, level desc nulls first) as rn
        from user_dim where user_id is not null
    ) where rn = 1
)
select * from log_side
union all
select * from dim_side d where not exists (select 1 from log_side l where l.user_id = d.user_id)
