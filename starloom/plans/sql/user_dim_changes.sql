-- Per user in both the earlier users dimension and the log: earlier and latest values.
with latest as (
    select cast(user_id as varchar) as user_id, first_name, last_name, gender, level
    from (
        select *, row_number() over (
            partition by user_id
            order by ts desc nulls first, first_name desc nulls first, last_name desc nulls first,
                     gender desc nulls first, level desc nulls first) as rn
        from play_log where user_id is not null
    ) where rn = 1
), earlier as (
    select user_id, first_name, last_name, gender, level
    from (
        select *, row_number() over (
            partition by user_id
            order by first_name desc nulls first, last_name desc nulls first,
                     gender desc nulls first, level desc nulls first) as rn
        from user_dim where user_id is not null
    ) where rn = 1
)
select e.user_id, e.level as earlier_level, l.level as latest_level,
       e.last_name as earlier_last_name, l.last_name as latest_last_name,
       e.first_name is distinct from l.first_name as first_name_changed,
       e.last_name is distinct from l.last_name as last_name_changed,
       e.gender is distinct from l.gender as gender_changed,
       e.level is distinct from l.level as level_changed
from earlier e join latest l on e.user_id = l.user_id
