-- uses: order_states, fills
WITH resting AS (
    SELECT session_date, token, side, price, qty - coalesce((
        SELECT sum(fills.qty)
        FROM fills
        WHERE fills.session_date = state.session_date AND fills.feed_id = state.feed_id
          AND fills.order_id = state.order_id AND (fills.ts_ns, fills.row_no) > (state.ts_ns, state.row_no)
    ), 0) AS remaining
    FROM order_states AS state
    WHERE next_minute IS NULL AND msg_type <> 'X' AND price > 0
)
SELECT session_date, token, side,
       CAST(row_number() OVER (
           PARTITION BY session_date, token, side ORDER BY if(side = 'B', -price, price)
       ) AS INTEGER) AS book_level,
       price, count(*) AS open_orders, CAST(sum(remaining) AS BIGINT) AS open_qty
FROM resting
WHERE remaining > 0
GROUP BY session_date, token, side, price
QUALIFY book_level <= 5
