-- uses: ticks, trading_sessions
SELECT symbol,
       coalesce(sum(qty), 0) / (SELECT greatest(count(*), 1) FROM trading_sessions) AS daily_qty,
       count(qty) / (SELECT greatest(count(*), 1) FROM trading_sessions) AS daily_trades,
       count(DISTINCT session_date) AS active_sessions
FROM instruments
LEFT JOIN (FROM ticks WHERE priced AND session_date IN (FROM trading_sessions)) USING (token)
WHERE symbol IS NOT NULL
GROUP BY symbol
