-- uses: dated_viewings
WITH active AS (
    SELECT user_id, week_start, week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new
    FROM dated_viewings
    GROUP BY user_id, week_start
), carried AS (
    SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM active
)
SELECT week_start, count(is_new) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(is_new) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returned_users,
       count(*) FILTER (is_new IS NULL) AS lapsed_users
FROM active
FULL JOIN carried USING (user_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM active)
GROUP BY week_start
