-- uses: ticks
WITH saves AS (
    SELECT session_date, feed_id, row_no AS mark,
           lag(row_no, 1, 0) OVER (PARTITION BY session_date, feed_id ORDER BY row_no) AS previous_mark,
           min(saved_at) AS saved_at
    FROM feed_marks
    WHERE row_no IS NOT NULL
    GROUP BY session_date, feed_id, row_no
)
SELECT saves.*, count(DISTINCT row_no) AS row_count,
       min(epoch_us(saved_at) - epoch_us(event_time)) AS min_lag_micros,
       max(epoch_us(saved_at) - epoch_us(event_time)) AS max_lag_micros
FROM saves
LEFT JOIN ticks ON ticks.session_date = saves.session_date AND ticks.feed_id = saves.feed_id
               AND row_no > previous_mark AND row_no <= mark
GROUP BY ALL
