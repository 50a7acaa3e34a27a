SELECT * FROM raw_ticks QUALIFY row_number() OVER (PARTITION BY session_date, feed_id ORDER BY row_no DESC) = 1
