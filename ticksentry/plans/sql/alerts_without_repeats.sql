-- uses: trade_spikes, spikes
SELECT session_date, bucket_start, token, alert.symbol, alert.trade_count,
       once.is_alert IS NOT NULL AS still_spikes, coalesce(once.is_alert, false) AS still_alerts
FROM trade_spikes AS alert
LEFT JOIN (FROM spikes WHERE variant = 'each message once') AS once USING (session_date, bucket_start, token)
WHERE alert.is_alert
