-- uses: dated_viewings
WITH levels AS (
    SELECT user_id, week_start,
           CASE WHEN sum(watch_time) / 7 > 120 THEN 'Heavy'
                WHEN sum(watch_time) / 7 > 30 THEN 'Medium'
                WHEN sum(watch_time) / 7 > 0 THEN 'Light' END AS level
    FROM dated_viewings
    GROUP BY user_id, week_start
), moves AS (
    SELECT week_start, coalesce(earlier, 'Idle') AS from_level, coalesce(level, 'Idle') AS to_level
    FROM levels
    FULL JOIN (SELECT user_id, week_start + 7 AS week_start, level AS earlier FROM levels)
        USING (user_id, week_start)
    WHERE coalesce(earlier, level) IS NOT NULL AND week_start IN (SELECT week_start FROM levels)
)
SELECT week_start, from_level, to_level, count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY week_start, from_level) AS share
FROM moves
GROUP BY week_start, from_level, to_level
