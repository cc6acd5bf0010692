-- Per user in the upgrade funnel: visited, submitted, first submit, paid afterwards.
with known as (select * from play_log where user_id is not null and ts is not null),
f as (
    select user_id, bool_or(page = 'Upgrade') as visited, bool_or(page = 'Submit Upgrade') as submitted,
           min(ts) filter (where page = 'Submit Upgrade') as first_ms
    from known group by 1 having bool_or(page in ('Upgrade', 'Submit Upgrade'))
)
select f.user_id, coalesce(f.visited, false) as visited, coalesce(f.submitted, false) as submitted,
       epoch_ms(f.first_ms) as first_submit,
       case when f.first_ms is null then null
            else exists (select 1 from known k where k.user_id = f.user_id and k.ts > f.first_ms
                                                 and lower(trim(k.level)) = 'paid') end as paid_after
from f
