-- Artists whose records disagree on name, location or latitude text.
select artist_id, count(distinct artist_name) as names, count(distinct artist_location) as locations,
       count(distinct artist_latitude) as latitudes,
       case when count(try_cast(artist_latitude as double)) = 0 then null
            else max(artist_latitude) <> arg_max(artist_latitude, (try_cast(artist_latitude as double), artist_latitude))
                                         filter (where try_cast(artist_latitude as double) is not null)
       end as text_numeric_differ
from song_catalog where artist_id is not null group by 1
having count(distinct artist_name) > 1 or count(distinct artist_location) > 1 or count(distinct artist_latitude) > 1
