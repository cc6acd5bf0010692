-- How many titles are held by more than one record.
select count(*) as n from (select title from song_catalog group by title having count(*) > 1)
