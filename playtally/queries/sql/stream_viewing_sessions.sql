-- uses: viewing_sessions
SELECT user_id, session_start, session_end, viewings, watch_seconds FROM viewing_sessions
