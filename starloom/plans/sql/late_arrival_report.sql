-- Per log file date: rows, late rows and greatest lateness in days.
with r as (
    select cast(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) as date) as file_date,
           case when ts is not null then cast(epoch_ms(ts) as date) end as event_date
    from play_log
)
select file_date, count(*) as rows, count(*) filter (where event_date < file_date) as late_rows,
       cast(coalesce(max(file_date - event_date) filter (where event_date < file_date), 0) as int) as max_days_late
from r group by 1
