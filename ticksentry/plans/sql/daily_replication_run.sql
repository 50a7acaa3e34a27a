-- uses: ticks, trading_sessions
SELECT session_date, feed_id, trading_day, count(*) AS source_rows,
       count(*) FILTER (in_time AND latest) AS raw_rows,
       count(*) FILTER (in_time AND trading_day AND msg_type IS DISTINCT FROM 'M') AS clean_rows
FROM (
    SELECT *, session_date IN (FROM trading_sessions) AS trading_day,
           session_date = (SELECT max(session_date) FROM trading_sessions) AS latest,
           event_time IS NULL OR event_time <= session_date + TIME '15:31:00' AS in_time
    FROM ticks
)
GROUP BY ALL
