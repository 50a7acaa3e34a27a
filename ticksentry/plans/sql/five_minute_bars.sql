-- uses: bars
SELECT * EXCLUDE (variant, minutes, feed_id) FROM bars WHERE variant = 'all' AND minutes = 5
