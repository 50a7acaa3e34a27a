-- The ticks that go into each variant of the bars. feed_id is 0 where all feeds count together.
-- uses: marked_ticks, messages, checked_clean_lines, trading_sessions
WITH raw AS (
    SELECT session_date, feed_id, row_no, mark, seq_no, msg_type, side, token, price, qty, event_time, minute
    FROM marked_ticks
    WHERE msg_type IS DISTINCT FROM 'M' AND event_time IS NOT NULL
), filed AS (
    SELECT session_date, feed_id, seq_no, msg_type, side, token, price, qty, event_time,
           date_trunc('minute', event_time) AS minute
    FROM checked_clean_lines
    WHERE reason IS NULL AND event_time IS NOT NULL
), pooled AS (
    SELECT 'all' AS variant, unnest([1, 5]) AS minutes, * FROM raw
    UNION ALL BY NAME
    SELECT 'copied' AS variant, 1 AS minutes, * FROM raw WHERE row_no <= mark
    UNION ALL BY NAME
    SELECT 'each message once' AS variant, 1 AS minutes,
           session_date, feed_id, seq_no, msg_type, side, token, price, qty, event_time
    FROM messages WHERE event_time IS NOT NULL
    UNION ALL BY NAME
    SELECT 'trading days' AS variant, unnest([1, 5]) AS minutes, * FROM raw
    WHERE session_date IN (FROM trading_sessions) AND event_time <= session_date + TIME '15:31:00'
    UNION ALL BY NAME
    SELECT 'closed' AS variant, 1 AS minutes, * FROM raw
    QUALIFY minute < max(minute) OVER (PARTITION BY session_date, feed_id)
    UNION ALL BY NAME
    SELECT 'closed in files' AS variant, 1 AS minutes, * FROM filed
    QUALIFY minute < max(minute) OVER (PARTITION BY session_date, feed_id)
)
SELECT * REPLACE (0 AS feed_id) FROM pooled
UNION ALL BY NAME
SELECT 'closed per kind' AS variant, 1 AS minutes, * FROM raw
QUALIFY minute < max(minute) OVER (PARTITION BY session_date, feed_id, msg_type, side)
UNION ALL BY NAME
SELECT 'closed per kind in files' AS variant, 5 AS minutes, * FROM filed
QUALIFY minute < time_bucket(INTERVAL 5 MINUTE, max(minute) OVER (PARTITION BY session_date, feed_id, msg_type, side))
UNION ALL BY NAME
SELECT 'timely' AS variant, 1 AS minutes, * FROM raw
QUALIFY max(event_time) OVER (PARTITION BY session_date, feed_id ORDER BY row_no) < minute + INTERVAL 70 SECOND
    AND max(event_time) OVER (PARTITION BY session_date, feed_id) >= minute + INTERVAL 70 SECOND
