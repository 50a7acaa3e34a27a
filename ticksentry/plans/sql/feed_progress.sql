-- uses: marked_ticks
SELECT session_date, feed_id, max(row_no) AS last_row_no,
       last(msg_type ORDER BY row_no) AS last_msg_type, last(event_time ORDER BY row_no) AS last_time,
       max(seq_no) FILTER (msg_type IS DISTINCT FROM 'M') AS max_seq_no,
       max(minute) FILTER (msg_type IS DISTINCT FROM 'M') AS newest_minute,
       mark, count(DISTINCT row_no) FILTER (row_no > mark) AS pending_rows
FROM marked_ticks
GROUP BY ALL
