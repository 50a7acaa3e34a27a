-- uses: trade_spikes, ticks
SELECT * EXCLUDE (is_alert)
FROM trade_spikes
WHERE is_alert AND bucket_start < (SELECT max(minute) FROM ticks WHERE msg_type IS DISTINCT FROM 'M')
