-- uses: bars, scaled_baselines
SELECT bars.* EXCLUDE (variant, minutes), 2 * norm.base_qty AS base_qty, 2 * norm.base_trades AS base_trades
FROM bars JOIN scaled_baselines AS norm USING (minutes, symbol)
WHERE variant = 'closed per kind in files' AND trade_count > 2 * norm.base_trades
