-- uses: mart_user_engagement
SELECT user_id, watch_time, watch_count, days_since_signup, avg_daily_watch, engagement_level
FROM mart_user_engagement
