-- The users dimension: values of each user's latest event, NULL ts latest, ties to the greatest values.
select cast(user_id as varchar) as user_id, first_name, last_name, gender, level
from (
    select *, row_number() over (
        partition by user_id
        order by ts desc nulls first, first_name desc nulls first, last_name desc nulls first,
                 gender desc nulls first, level desc nulls first) as rn
    from play_log where user_id is not null
) where rn = 1
