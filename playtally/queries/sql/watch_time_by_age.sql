-- uses: mart_user_engagement
SELECT age_group, count(*) AS user_count, avg(watch_time) AS avg_watch_time,
       row_number() OVER (ORDER BY avg(watch_time) DESC, age_group)::INT AS rank
FROM mart_user_engagement
WHERE age_group IS NOT NULL
GROUP BY age_group
