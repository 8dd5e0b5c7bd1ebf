-- uses: enriched_viewings
WITH totals AS (
    SELECT user_id, sum(watch_time) AS watch_time, count(*) AS watch_count
    FROM enriched_viewings
    GROUP BY user_id
), tenures AS (
    SELECT t.*, u.name, u.country, u.age_group, u.signup_date,
           floor((epoch_us(TIMESTAMP '2025-04-01') - epoch_us(u.signup_date)) / 86400e6)::BIGINT
               AS days_since_signup
    FROM totals t
    LEFT JOIN clean_users u ON u.user_id = t.user_id
), rates AS (
    SELECT *,
           CASE WHEN days_since_signup <> 0 THEN watch_time / days_since_signup
                WHEN days_since_signup = 0 AND watch_time <> 0 THEN watch_time * 'inf'::DOUBLE
                ELSE 0 END AS avg_daily_watch
    FROM tenures
)
SELECT *,
       CASE WHEN avg_daily_watch > 120 THEN 'Heavy'
            WHEN avg_daily_watch > 30 THEN 'Medium'
            WHEN avg_daily_watch > 0 THEN 'Light' END AS engagement_level
FROM rates
