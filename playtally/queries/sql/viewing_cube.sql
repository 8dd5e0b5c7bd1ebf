-- uses: enriched_viewings
SELECT country, age_group, genre, device, count(*) AS watch_count, sum(watch_time) AS watch_time,
       count(DISTINCT user_id) AS viewers
FROM (
    SELECT * REPLACE (coalesce(device, 'Unknown') AS device)
    FROM enriched_viewings
    WHERE country IS NOT NULL AND genre IS NOT NULL
)
GROUP BY CUBE (country, age_group, genre, device)
HAVING count(*) > 0
