-- The one-minute bars that can spike.
-- uses: minute_bars, scaled_baselines
SELECT minute_bars.*, base_qty, base_trades
FROM minute_bars JOIN scaled_baselines USING (symbol)
WHERE minutes = 1 AND base_trades > 0
