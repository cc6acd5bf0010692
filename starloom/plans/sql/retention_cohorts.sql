-- Per week of first play and later week: the cohort's users who played, and their share.
with weeks as (
    select distinct user_id, cast(date_trunc('week', epoch_ms(ts)) as date) as week
    from play_log where page = 'NextSong' and user_id is not null and ts is not null
), cohorts as (
    select user_id, min(week) as cohort_week from weeks group by user_id
), sizes as (
    select cohort_week, count(*) as cohort_users from cohorts group by cohort_week
)
select cohort_week, cast((week - cohort_week) / 7 as int) as weeks_later, count(*) as users, cohort_users,
       count(*) / cohort_users as share
from weeks join cohorts using (user_id) join sizes using (cohort_week)
group by cohort_week, week, cohort_users
