-- Titles held by more than one catalogue record.
select title, count(*) as count from song_catalog group by title having count(*) > 1
