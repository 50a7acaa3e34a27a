-- The sound baseline updates, numbered in update order.
-- uses: update_lines
SELECT symbol, TRY_CAST(qty AS DOUBLE) AS daily_qty, TRY_CAST(trades AS DOUBLE) AS daily_trades,
       updated_on, row_number() OVER (ORDER BY updated_on, file_no, line_no) AS turn
FROM (
    SELECT *, fields[list_position(header, 'Stock')] AS symbol,
           fields[list_position(header, 'normean_quantity')] AS qty,
           fields[list_position(header, 'normean_trd')] AS trades
    FROM update_lines
    WHERE list = 'baselines' AND list_has_all(unique_titles, ['Stock', 'normean_quantity', 'normean_trd'])
)
WHERE symbol <> '' AND qty SIMILAR TO '(-?\d+(\.\d+)?)?' AND trades SIMILAR TO '(-?\d+(\.\d+)?)?'
