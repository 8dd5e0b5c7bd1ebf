-- uses: enriched_viewings
SELECT user_id, movie_id, title, genre, watch_time, duration,
       CASE WHEN duration <> 0 THEN least(greatest(watch_time / duration, 0), 1)
            WHEN duration = 0 AND watch_time > 0 THEN 1
            WHEN duration = 0 AND watch_time < 0 THEN 0 END AS watch_completion,
       device, timestamp
FROM enriched_viewings
