-- The staged events stored and scanned back (no line numbers for staged input).
select *, cast(null as int) as line_no from play_log
