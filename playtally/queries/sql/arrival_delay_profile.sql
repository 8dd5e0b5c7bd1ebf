WITH viewings AS (
    SELECT timestamp::DATE AS date, timestamp, received_at, max(received_at) OVER () AS now
    FROM watch_logs
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT date, count(*) AS viewings, count(*) FILTER (received_at < timestamp) AS clock_ahead,
       avg((received_at <= timestamp + INTERVAL 6 HOUR)::INT)
           FILTER (received_at >= timestamp AND date + INTERVAL 30 HOUR <= now) AS within_6_hours,
       avg((received_at <= timestamp + INTERVAL 1 DAY)::INT)
           FILTER (received_at >= timestamp AND date + INTERVAL 2 DAY <= now) AS within_1_day,
       avg((received_at <= timestamp + INTERVAL 7 DAY)::INT)
           FILTER (received_at >= timestamp AND date + INTERVAL 8 DAY <= now) AS within_7_days,
       max(received_at) AS last_arrival,
       date + INTERVAL 31 DAY <= now AS is_final
FROM viewings
GROUP BY date, now
