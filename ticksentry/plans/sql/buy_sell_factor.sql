-- uses: trade_spikes
SELECT session_date, token, symbol, count(*) AS spikes,
       CAST(sum(buy_orders) AS BIGINT) AS buy_orders, CAST(sum(sell_orders) AS BIGINT) AS sell_orders,
       sum(buy_orders) / nullif(sum(sell_orders), 0) AS factor
FROM trade_spikes
GROUP BY ALL
