-- uses: incremental_active_users
SELECT grain, period_start, active_users FROM incremental_active_users
