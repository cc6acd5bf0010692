-- The staged log without exact repeated rows.
select distinct * from play_log
