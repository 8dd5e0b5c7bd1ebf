-- uses: table_totals, remaining_totals
SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
       earlier.total AS total_before, later.total AS total_after
FROM table_totals AS earlier JOIN remaining_totals AS later USING (table_name)
WHERE table_name <> 'movies'
