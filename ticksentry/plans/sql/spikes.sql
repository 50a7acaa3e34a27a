-- The graded spikes of every variant of the bars.
-- uses: bars, scaled_baselines
SELECT bars.*, base_qty, base_trades,
       row_number() OVER (PARTITION BY variant, minutes, session_date, feed_id, token ORDER BY bucket_start)
           AS repeat_count,
       CAST(floor(traded_qty / nullif(base_qty, 0)) AS BIGINT) AS qty_ratio,
       coalesce(repeat_count >= 4 AND trade_count >= 20 AND traded_qty >= 2 * base_qty, false) AS is_alert
FROM bars JOIN scaled_baselines USING (minutes, symbol)
WHERE base_trades > 0 AND trade_count > 3 * base_trades
