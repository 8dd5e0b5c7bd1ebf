-- uses: plays
WITH openings AS (
    SELECT user_id, started AS session_start
    FROM (SELECT user_id, started, max(ended) AS ended FROM plays GROUP BY ALL)
    QUALIFY coalesce(started > INTERVAL 30 MINUTE + max(ended) OVER (
        PARTITION BY user_id ORDER BY started ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT p.user_id, session_start, max(ended) AS session_end, count(*) AS viewings,
       sum(seconds)::BIGINT AS watch_seconds, count(DISTINCT movie_id) AS titles
FROM plays p
ASOF JOIN openings o ON o.user_id = p.user_id AND p.started >= o.session_start
GROUP BY p.user_id, session_start
