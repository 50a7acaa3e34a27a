-- Ticks with their feed's current mark.
-- uses: ticks
SELECT ticks.*, coalesce(mark, 0) AS mark
FROM ticks
LEFT JOIN (SELECT session_date, feed_id, max(row_no) AS mark FROM feed_marks GROUP BY ALL) USING (session_date, feed_id)
