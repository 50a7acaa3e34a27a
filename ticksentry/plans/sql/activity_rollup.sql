-- uses: ticks
WITH kinds AS (
    SELECT session_date, feed_id, if(msg_type IN ('T', 'N', 'M', 'X'), msg_type, 'other') AS kind, token,
           date_trunc('second', event_time) AS second
    FROM ticks
), rates AS (
    SELECT session_date, feed_id, kind, count(second) AS rate
    FROM kinds
    GROUP BY second, CUBE (session_date, feed_id, kind)
)
SELECT *, (
    SELECT max(rate)
    FROM rates
    WHERE rates.session_date IS NOT DISTINCT FROM cell.session_date
      AND rates.feed_id IS NOT DISTINCT FROM cell.feed_id AND rates.kind IS NOT DISTINCT FROM cell.kind
) AS peak_per_second
FROM (
    SELECT session_date, feed_id, kind, count(*) AS messages, count(DISTINCT token) AS tokens
    FROM kinds
    GROUP BY CUBE (session_date, feed_id, kind)
    HAVING messages > 0
) AS cell
