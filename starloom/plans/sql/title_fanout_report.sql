-- Play titles matching several catalogue rows, with the fact rows they produce.
with rec as (select title, count(*) as records from song_catalog where title is not null group by 1 having count(*) > 1),
pl as (select song, count(*) as plays from play_log where page = 'NextSong' group by 1)
select pl.song, rec.records, pl.plays, pl.plays * rec.records as fact_rows
from pl join rec on pl.song = rec.title
