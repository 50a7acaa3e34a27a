-- uses: ticks, finite_baselines
WITH counts AS (
    SELECT symbol, session_date, count(*) AS trades FROM ticks JOIN instruments USING (token) WHERE priced GROUP BY ALL
), audited AS (
    SELECT symbol, daily_trades, unnest((SELECT list(DISTINCT session_date) FROM raw_ticks)) AS session_date
    FROM finite_baselines
    WHERE daily_trades > 0 AND symbol IN (SELECT symbol FROM instruments)
)
SELECT symbol, daily_trades, median(coalesce(trades, 0)) AS median_trades, median_trades / daily_trades AS ratio, CASE
    WHEN median_trades > 2 * daily_trades THEN 'too_low'
    WHEN median_trades < daily_trades / 2 THEN 'too_high'
    ELSE 'ok'
END AS verdict
FROM audited LEFT JOIN counts USING (symbol, session_date)
GROUP BY symbol, daily_trades
