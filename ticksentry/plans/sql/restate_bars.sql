-- uses: minute_bars, bars
SELECT new.*, CASE
    WHEN old.token IS NULL THEN 'inserted'
    WHEN (new.trade_count, new.traded_qty, new.vwap, new.buy_orders, new.sell_orders)
         IS DISTINCT FROM (old.trade_count, old.traded_qty, old.vwap, old.buy_orders, old.sell_orders) THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM minute_bars AS new
LEFT JOIN (FROM bars WHERE variant = 'copied') AS old USING (session_date, bucket_start, token)
