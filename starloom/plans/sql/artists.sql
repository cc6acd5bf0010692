-- The artists dimension: per-artist maxima of each attribute.
select artist_id, max(artist_name) as name, max(artist_location) as location,
       max(artist_latitude) as latitude, max(artist_longitude) as longitude
from song_catalog group by artist_id
