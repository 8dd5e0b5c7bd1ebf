-- uses: plays
WITH changes AS (
    SELECT unnest([started, ended]) AS instant, unnest([1, -1]) AS change FROM plays
    UNION ALL
    SELECT unnest(generate_series(date_trunc('hour', started), ended, INTERVAL 1 HOUR)), 0
    FROM plays
), levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS playing
    FROM changes
    GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, playing::BIGINT AS peak_plays, instant AS peak_at
FROM levels
WHERE playing > 0
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY playing DESC, instant) = 1
