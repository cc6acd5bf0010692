-- Catalogue titles held by more than one record.
select title, count(*) as records, count(distinct song_id) as songs
from song_catalog group by title having count(*) > 1
