-- The baselines, with null for every figure that isn't finite.
SELECT symbol, if(isfinite(daily_qty), daily_qty, NULL) AS daily_qty,
       if(isfinite(daily_trades), daily_trades, NULL) AS daily_trades
FROM baselines
