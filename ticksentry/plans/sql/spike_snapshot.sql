-- uses: trade_spikes
SELECT * EXCLUDE (repeat_count, qty_ratio, is_alert), count(*) OVER (PARTITION BY session_date, token) AS day_spikes
FROM trade_spikes
