WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           movie_id
    FROM watch_logs
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      AND received_at <= timestamp + INTERVAL 24 HOUR
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INT AS rank,
       movie_id, count(*) AS views
FROM windowed
GROUP BY window_start, movie_id
QUALIFY rank <= 5
