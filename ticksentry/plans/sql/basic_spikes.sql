-- uses: minute_bars, scaled_baselines
SELECT minute_bars.*, 2 * norm.base_qty AS base_qty, 2 * norm.base_trades AS base_trades
FROM minute_bars JOIN scaled_baselines AS norm USING (symbol)
WHERE minutes = 1 AND trade_count > 2 * norm.base_trades
