-- Changes of normalised level between consecutive distinct events of a user.
with ev as (
    select distinct * from play_log where user_id is not null and ts is not null and level is not null
), seq as (
    select user_id, ts, lower(trim(level)) as level,
           lag(lower(trim(level))) over (partition by user_id order by ts, lower(trim(level))) as prev_level
    from ev
)
select user_id, epoch_ms(ts) as changed_at, prev_level as from_level, level as to_level
from seq where prev_level is not null and prev_level <> level
