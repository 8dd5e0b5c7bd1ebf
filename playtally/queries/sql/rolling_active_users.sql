-- uses: dated_viewings
SELECT d.date,
       count(DISTINCT user_id) FILTER (v.date = d.date) AS active_1d,
       count(DISTINCT user_id) FILTER (v.date > d.date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       active_1d / active_7d AS stickiness_7d,
       active_1d / active_28d AS stickiness_28d
FROM (SELECT DISTINCT date FROM dated_viewings) d
JOIN (SELECT DISTINCT user_id, date FROM dated_viewings) v ON v.date BETWEEN d.date - 27 AND d.date
GROUP BY d.date
