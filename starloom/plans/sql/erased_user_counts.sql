WITH erased AS (SELECT DISTINCT user_id FROM play_log WHERE page = 'Downgrade' AND user_id IS NOT NULL),
events AS (SELECT *, user_id IN (SELECT user_id FROM erased) IS TRUE AS gone FROM play_log),
fact AS (
    SELECT e.ts, e.gone FROM events e LEFT JOIN song_catalog s ON e.song = s.title WHERE e.page = 'NextSong'
),
instants AS (SELECT ts, bool_and(gone) AS gone FROM fact GROUP BY ts),
users AS (SELECT user_id, bool_or(gone) AS gone FROM events WHERE user_id IS NOT NULL GROUP BY user_id),
artists AS (SELECT DISTINCT artist_id FROM song_catalog)
SELECT 'staging_events' AS table_name, count(*) FILTER (NOT gone) AS row_count, count(*) FILTER (gone) AS rows_removed FROM events
UNION ALL SELECT 'songplays', count(*) FILTER (NOT gone), count(*) FILTER (gone) FROM fact
UNION ALL SELECT 'users', count(*) FILTER (NOT gone), count(*) FILTER (gone) FROM users
UNION ALL SELECT 'songs', count(*), 0 FROM song_catalog
UNION ALL SELECT 'artists', count(*), 0 FROM artists
UNION ALL SELECT 'time', count(*) FILTER (NOT gone), count(*) FILTER (gone) FROM instants
