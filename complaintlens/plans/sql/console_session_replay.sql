SELECT request_id, session_id, seq, option, status, rate_pct FROM replay
