-- The first arrival of each exchange message.
-- uses: ticks
SELECT *, count(*) OVER message AS copies
FROM ticks
WINDOW message AS (PARTITION BY session_date, feed_id, seq_no, if(seq_no IS NULL, row_no, 0))
QUALIFY row_number() OVER (message ORDER BY row_no) = 1
