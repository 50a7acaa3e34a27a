-- uses: trading_hour_ticks
WITH traded AS (
    SELECT session_date, token, since_open // 5 AS slot, count(*) AS trades, CAST(sum(qty) AS BIGINT) AS qty,
           last(price ORDER BY ts_ns, feed_id, row_no) AS price
    FROM trading_hour_ticks WHERE priced GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(75)) AS slot FROM (SELECT DISTINCT session_date, token FROM traded)
)
SELECT grid.session_date, grid.session_date + TIME '09:15:00' + to_minutes(5 * grid.slot) AS bucket_start, grid.token,
       if(traded.slot = grid.slot, trades, 0) AS trades, if(traded.slot = grid.slot, qty, 0) AS traded_qty,
       price AS last_price, CAST(grid.slot - traded.slot AS INTEGER) AS idle_buckets
FROM grid
ASOF LEFT JOIN traded
    ON grid.session_date = traded.session_date AND grid.token = traded.token AND grid.slot >= traded.slot
