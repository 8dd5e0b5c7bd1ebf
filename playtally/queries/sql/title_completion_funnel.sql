-- uses: mart_watch_summary
SELECT movie_id, count(*) AS plays,
       count(*) FILTER (watch_completion >= 0.25) AS reached_25,
       count(*) FILTER (watch_completion >= 0.5) AS reached_50,
       count(*) FILTER (watch_completion >= 0.75) AS reached_75,
       count(*) FILTER (watch_completion >= 1) AS reached_100,
       avg(watch_completion) AS mean_completion, median(watch_completion) AS median_completion
FROM mart_watch_summary
WHERE watch_completion IS NOT NULL
GROUP BY movie_id
