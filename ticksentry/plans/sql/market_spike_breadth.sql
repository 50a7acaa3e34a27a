-- uses: watched_bars, trade_spikes
SELECT session_date, bucket_start, count(*) AS watched_bars, count(repeat_count) AS spikes,
       count(*) FILTER (is_alert) AS alerts, count(repeat_count) / count(*) AS spike_share,
       count(*) FILTER (repeat_count = 1) AS new_tokens,
       (SELECT count(DISTINCT token) FROM trade_spikes AS earlier
        WHERE earlier.session_date = bar.session_date AND earlier.bucket_start <= bar.bucket_start) AS tokens_so_far,
       first(token ORDER BY bar.trade_count DESC, token) FILTER (repeat_count IS NOT NULL) AS top_token
FROM watched_bars AS bar LEFT JOIN trade_spikes USING (session_date, bucket_start, token)
GROUP BY bar.session_date, bar.bucket_start
