-- uses: dated_viewings, clean_users
WITH daily AS (
    SELECT country, date, count(DISTINCT user_id) AS n
    FROM dated_viewings
    JOIN clean_users USING (user_id)
    GROUP BY ALL
), grid AS (
    SELECT country, unnest((SELECT list(DISTINCT date) FROM dated_viewings)) AS date
    FROM (SELECT DISTINCT country FROM daily)
), trailing_days AS (
    SELECT g.country, g.date, g.back, coalesce(d.n, 0) AS n
    FROM (SELECT *, unnest(range(29))::INT AS back FROM grid) g
    LEFT JOIN daily d ON d.country = g.country AND d.date = g.date - g.back
)
SELECT country, date, max(n) FILTER (back = 0) AS active_users,
       avg(n) FILTER (back > 0) AS baseline_mean,
       stddev_samp(n) FILTER (back > 0) AS baseline_stddev,
       (active_users - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM trailing_days
GROUP BY country, date
