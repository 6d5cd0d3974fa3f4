-- Session events with epoch-second times as UTC timestamps.
SELECT session, aid, make_timestamp(CAST(ts AS BIGINT) * 1000000) AS ts, type FROM session_events
