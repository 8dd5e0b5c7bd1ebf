-- uses: dated_viewings
WITH entries AS (
    SELECT experiment, user_id, min(arm) AS arm, min(assigned_at) AS entered
    FROM experiment_assignments a
    WHERE user_id IS NOT NULL AND a.arm IS NOT NULL
    GROUP BY experiment, user_id
    HAVING count(DISTINCT a.arm) = 1
), outcomes AS (
    SELECT experiment, arm, coalesce(sum(watch_time), 0) AS minutes
    FROM entries e
    LEFT JOIN dated_viewings v
        ON v.user_id = e.user_id AND timestamp >= entered AND timestamp < entered + INTERVAL 14 DAY
    GROUP BY experiment, arm, e.user_id
), arms AS (
    SELECT experiment, arm, count(*) AS n, avg(minutes) AS mean, var_samp(minutes) AS variance
    FROM outcomes
    GROUP BY experiment, arm
)
SELECT a.experiment, a.arm, a.n AS user_count, a.mean AS mean_minutes,
       sqrt(a.variance) AS stddev_minutes, a.mean - c.mean AS difference,
       difference / nullif(sqrt(a.variance / a.n + c.variance / c.n), 0) AS t_statistic
FROM arms a
LEFT JOIN arms c ON c.experiment = a.experiment AND c.arm = 'control' AND a.arm <> 'control'
