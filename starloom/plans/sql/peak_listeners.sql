WITH plays AS (
    SELECT DISTINCT user_id, ts, ts + CAST(ceil(length) AS BIGINT) * 1000 AS stop
    FROM play_log
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(length) AND length > 0
),
hours AS (
    SELECT DISTINCT unnest(range(ts // 3600000, (stop - 1) // 3600000 + 1)) * 3600000 AS hour FROM plays
),
instants AS (
    SELECT hour, hour AS instant FROM hours
    UNION
    SELECT ts // 3600000 * 3600000, ts FROM plays
),
counts AS (
    SELECT hour, instant, count(DISTINCT user_id) AS n
    FROM instants JOIN plays ON ts <= instant AND instant < stop
    GROUP BY hour, instant
)
SELECT make_timestamp(hour * 1000) AS hour_start, n AS peak_listeners, make_timestamp(instant * 1000) AS peak_at
FROM counts
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n DESC, instant) = 1
