-- uses: closed_accounts
SELECT * FROM watch_logs ANTI JOIN closed_accounts USING (user_id)
