-- uses: spikes
SELECT * EXCLUDE (variant, minutes, feed_id, is_alert) FROM spikes WHERE variant = 'closed in files' AND is_alert
