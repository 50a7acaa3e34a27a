-- uses: spikes
SELECT session_date, token, symbol, count(*) AS spikes, count(*) FILTER (is_alert) AS alerts,
       min(bucket_start) AS first_spike, max(bucket_start) AS last_spike,
       sum(buy_orders) / nullif(sum(sell_orders), 0) AS factor
FROM spikes
WHERE variant = 'closed in files'
GROUP BY ALL
