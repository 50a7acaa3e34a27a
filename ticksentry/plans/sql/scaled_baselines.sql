SELECT minutes, symbol,
       CASE WHEN isfinite(daily_qty) THEN CAST(floor(daily_qty / (375 / minutes)) AS BIGINT) END AS base_qty,
       CASE WHEN isfinite(daily_trades) THEN CAST(floor(daily_trades / (375 / minutes)) AS BIGINT) END AS base_trades
FROM (SELECT *, unnest([1, 5]) AS minutes FROM baselines)
