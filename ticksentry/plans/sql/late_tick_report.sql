-- uses: ticks
WITH clocked AS (
    SELECT session_date, feed_id, msg_type, minute, max(event_time) OVER (
        PARTITION BY session_date, feed_id ORDER BY row_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS clock
    FROM ticks
    WHERE event_time IS NOT NULL AND msg_type IS DISTINCT FROM 'M'
)
SELECT session_date, feed_id, wait_seconds, count(*) AS ticks,
       count(*) FILTER (clock >= minute + to_seconds(60 + wait_seconds)) AS late_ticks,
       count(*) FILTER (clock >= minute + to_seconds(60 + wait_seconds) AND msg_type = 'T') AS late_trades
FROM (SELECT *, unnest([0, 10, 60, 300, 1800]) AS wait_seconds FROM clocked)
GROUP BY session_date, feed_id, wait_seconds
