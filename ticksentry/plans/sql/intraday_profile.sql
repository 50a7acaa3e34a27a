-- uses: trading_hour_ticks
WITH trades AS (
    SELECT token, since_open // 15 AS slot, qty FROM trading_hour_ticks WHERE priced
), slots AS (
    SELECT token, CAST(slot AS INTEGER) AS slot, count(qty) AS trades,
           CAST(coalesce(sum(qty), 0) AS BIGINT) AS traded_qty
    FROM (SELECT token, unnest(range(25)) AS slot FROM (SELECT DISTINCT token FROM trades))
    LEFT JOIN trades USING (token, slot)
    GROUP BY ALL
)
SELECT *, traded_qty / sum(traded_qty) OVER whole AS qty_share,
       sum(traded_qty) OVER (whole ORDER BY slot) / sum(traded_qty) OVER whole AS cumulative_share
FROM slots
WINDOW whole AS (PARTITION BY token)
