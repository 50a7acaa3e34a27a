-- uses: spikes
SELECT * EXCLUDE (variant, feed_id, is_alert) FROM spikes WHERE variant = 'trading days' AND is_alert
