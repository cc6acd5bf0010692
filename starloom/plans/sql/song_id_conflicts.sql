-- Song ids whose catalogue records differ in title, artist, year or duration.
select song_id, count(*) as records, count(distinct title) as titles, count(distinct artist_id) as artists,
       count(distinct year) as years, count(distinct duration) as durations
from song_catalog where song_id is not null
group by song_id
having count(distinct (title, artist_id, year, duration)) > 1
