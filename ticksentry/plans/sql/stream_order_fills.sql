-- uses: ticks
WITH timed AS (
    SELECT DISTINCT * FROM ticks WHERE CAST(event_time AS DATE) = session_date
), trade AS (
    SELECT *, unnest(['B', 'S']) AS filled_side, unnest([ref_a, ref_b]) AS filled_order FROM timed WHERE priced
)
SELECT placed.session_date, placed.feed_id, placed.row_no AS order_row_no, trade.row_no AS trade_row_no, placed.token,
       placed.side, trade.price, trade.qty, epoch_us(trade.event_time) - epoch_us(placed.event_time) AS wait_micros
FROM (FROM timed WHERE msg_type = 'N') AS placed
JOIN trade
    ON trade.session_date = placed.session_date AND trade.feed_id = placed.feed_id AND trade.token = placed.token
   AND filled_side = placed.side AND filled_order = placed.ref_a
WHERE wait_micros BETWEEN 0 AND 60000000
