SELECT session_date, feed_id, counter,
       lag(value) OVER (PARTITION BY session_date, feed_id, counter ORDER BY value) + 1 AS gap_start,
       value - 1 AS gap_end, value - gap_start AS missing
FROM (
    SELECT session_date, feed_id, 'row_no' AS counter, row_no AS value FROM raw_ticks
    UNION
    SELECT session_date, feed_id, 'seq_no', seq_no FROM raw_ticks WHERE seq_no IS NOT NULL
)
QUALIFY missing > 0
