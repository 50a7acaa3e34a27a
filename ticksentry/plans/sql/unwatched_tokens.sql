-- uses: ticks, finite_baselines
SELECT token, instruments.symbol, CASE
           WHEN instruments.token IS NULL THEN 'unlisted'
           WHEN instruments.symbol IS NULL THEN 'no_symbol'
           WHEN norm.symbol IS NULL THEN 'no_baseline'
           ELSE 'low_baseline'
       END AS reason,
       count(*) AS trades, count(DISTINCT session_date) AS sessions, max(session_date) AS last_session
FROM ticks
LEFT JOIN instruments USING (token)
LEFT JOIN finite_baselines AS norm ON norm.symbol = instruments.symbol
WHERE msg_type = 'T' AND token IS NOT NULL AND coalesce(daily_trades, 0) < 375
GROUP BY ALL
