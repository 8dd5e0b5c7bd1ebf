-- uses: dated_viewings
SELECT user_id, movie_id, timestamp AS started,
       floor(least(greatest(watch_time, 0), 1440) * 60)::BIGINT AS seconds,
       timestamp + to_seconds(seconds) AS ended
FROM dated_viewings
