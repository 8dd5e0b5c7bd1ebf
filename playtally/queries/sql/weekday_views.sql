-- uses: mart_watch_summary
WITH counted AS (
    SELECT isodow(timestamp) - 1 AS day, count(*) AS views FROM mart_watch_summary GROUP BY day
)
SELECT day::INT AS day_index, dayname(DATE '2024-01-01' + day::INT) AS day_of_week, views,
       views IS NOT NULL AND row_number() OVER (ORDER BY views DESC NULLS LAST, day) = 1 AS is_peak
FROM range(7) week(day)
LEFT JOIN counted USING (day)
