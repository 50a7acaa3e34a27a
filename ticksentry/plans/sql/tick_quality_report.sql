-- uses: ticks
SELECT session_date, feed_id, count(*) AS row_count, count(*) - count(DISTINCT row_no) AS repeated_rows,
       max(row_no) - min(row_no) + 1 - count(DISTINCT row_no) AS lost_rows,
       count(*) FILTER (msg_type IS NULL OR msg_type NOT IN ('T', 'N', 'M', 'X', 'Z')) AS unknown_type,
       count(*) FILTER (CAST(event_time AS DATE) IS DISTINCT FROM session_date) AS bad_time,
       count(*) FILTER (msg_type IN ('T', 'N') AND seq_no IS NULL) AS no_seq,
       count(*) FILTER (msg_type IN ('T', 'N') AND token IS NULL) AS no_token,
       count(*) FILTER (msg_type IN ('T', 'N') AND (coalesce(price, 0) <= 0 OR coalesce(qty, 0) <= 0)) AS bad_amount,
       count(*) FILTER (msg_type = 'N' AND side IS NULL) AS no_side
FROM ticks
GROUP BY ALL
