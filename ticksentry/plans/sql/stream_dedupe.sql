SELECT DISTINCT session_date, feed_id, * EXCLUDE (session_date, feed_id) FROM raw_ticks
