-- uses: audiences
SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared, a.size + b.size - count(*) AS either
FROM audiences a
JOIN audiences b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size
HAVING shared >= 3
