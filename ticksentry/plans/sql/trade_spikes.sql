-- uses: spikes
SELECT * EXCLUDE (variant, minutes, feed_id) FROM spikes WHERE variant = 'all' AND minutes = 1
