-- uses: genre_popularity, genre_completion
SELECT genre, p.rank, p.watch_count, c.watch_completion
FROM genre_popularity p
JOIN genre_completion c USING (genre)
WHERE p.rank <= 3
