-- uses: bars
SELECT * EXCLUDE (variant, minutes) FROM bars WHERE variant = 'closed per kind'
