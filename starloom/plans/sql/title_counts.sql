-- Catalogue records per title.
select title, count(*) as count from song_catalog group by title
