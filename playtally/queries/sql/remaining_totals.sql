-- with: watch_logs = remaining_watch_logs
-- with: users = remaining_users
-- uses: table_totals
SELECT * FROM table_totals
