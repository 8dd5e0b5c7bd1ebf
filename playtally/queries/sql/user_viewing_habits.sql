-- uses: dated_viewings
WITH counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY user_id, hour(timestamp)) AS in_hour,
           count(*) OVER (PARTITION BY user_id, isodow(date)) AS on_day,
           count(device) OVER (PARTITION BY user_id, device) AS on_device,
           date - dense_rank() OVER (PARTITION BY user_id ORDER BY date)::INT AS run
    FROM dated_viewings
), runs AS (
    SELECT *, count(DISTINCT date) OVER (PARTITION BY user_id, run) AS streak FROM counted
)
SELECT user_id, first(hour(timestamp) ORDER BY in_hour DESC, hour(timestamp))::INT AS prime_hour,
       first(dayname(date) ORDER BY on_day DESC, isodow(date)) AS prime_day,
       first(device ORDER BY on_device DESC, device) AS main_device,
       count(DISTINCT date) AS active_days, max(streak) AS longest_streak,
       first(date ORDER BY streak DESC, date) AS streak_start
FROM runs
GROUP BY user_id
