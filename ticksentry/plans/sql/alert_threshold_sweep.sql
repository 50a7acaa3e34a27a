-- uses: watched_bars
WITH settings AS (
    SELECT *, unnest([1, 2, 3]) AS qty_multiple
    FROM (SELECT *, unnest([10, 20, 30]) AS min_trades
          FROM (SELECT *, unnest([2, 4, 6]) AS min_repeat FROM (SELECT unnest([2, 3, 4, 5]) AS spike_multiple)))
), graded AS (
    SELECT settings.*, session_date, token,
           row_number() OVER (PARTITION BY settings, session_date, token ORDER BY bucket_start) >= min_repeat
               AND trade_count >= min_trades AND traded_qty >= qty_multiple * base_qty AS is_alert
    FROM settings LEFT JOIN watched_bars ON trade_count > spike_multiple * base_trades
)
SELECT spike_multiple, min_repeat, min_trades, qty_multiple, count(token) AS spikes,
       count(*) FILTER (is_alert) AS alerts, count(DISTINCT (session_date, token)) FILTER (is_alert) AS token_days
FROM graded
GROUP BY ALL
