-- uses: baseline_updates, finite_baselines
SELECT symbol, daily_qty, daily_trades, updated_on,
       if(symbol IN (SELECT symbol FROM baselines), 'replaced', 'inserted') AS action
FROM baseline_updates
QUALIFY turn = max(turn) OVER (PARTITION BY symbol)
UNION ALL
SELECT *, NULL, 'kept' FROM finite_baselines ANTI JOIN baseline_updates USING (symbol)
