-- uses: ticks, scaled_baselines
SELECT minute - to_minutes(back) AS span_start, token, symbol, count(*) AS trades,
       CAST(sum(qty) AS BIGINT) AS traded_qty, base_trades
FROM (SELECT *, unnest(range(5)) AS back FROM ticks WHERE priced AND CAST(event_time AS DATE) = session_date)
JOIN instruments USING (token)
JOIN scaled_baselines USING (symbol)
WHERE minutes = 5 AND base_trades > 0
GROUP BY span_start, token, symbol, base_trades
HAVING trades > 3 * base_trades
