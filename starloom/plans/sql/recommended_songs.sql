WITH heard AS (
    SELECT DISTINCT user_id, song FROM play_log WHERE page = 'NextSong' AND user_id IS NOT NULL AND song IS NOT NULL
),
songs AS (SELECT song, count(*) AS listeners FROM heard GROUP BY song),
unheard AS (
    SELECT user_id, song, listeners
    FROM (SELECT DISTINCT user_id FROM heard) CROSS JOIN songs
    ANTI JOIN heard USING (user_id, song)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY listeners DESC, song) AS rank, song
FROM unheard
QUALIFY rank <= 10
