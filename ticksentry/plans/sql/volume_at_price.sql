-- uses: ticks
SELECT *, sum(traded_qty) OVER (token_day ORDER BY price) / sum(traded_qty) OVER token_day AS cumulative_share,
       row_number() OVER (token_day ORDER BY traded_qty DESC, price) = 1 AS is_busiest
FROM (
    SELECT session_date, token, price, count(*) AS trades, CAST(sum(qty) AS BIGINT) AS traded_qty
    FROM ticks WHERE priced GROUP BY ALL
)
WINDOW token_day AS (PARTITION BY session_date, token)
