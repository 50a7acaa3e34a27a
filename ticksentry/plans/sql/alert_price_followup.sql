-- uses: ticks, trade_spikes
SELECT *, (later_price - alert_price) / alert_price AS price_change
FROM (
    SELECT alert.session_date, bucket_start, alert.token, horizon_minutes,
           last(price ORDER BY ts_ns, feed_id, row_no) FILTER (minute <= bucket_start) AS alert_price,
           count(*) FILTER (minute > bucket_start) AS later_trades,
           last(price ORDER BY ts_ns, feed_id, row_no) FILTER (minute > bucket_start) AS later_price
    FROM (SELECT *, unnest([5, 15, 30]) AS horizon_minutes FROM trade_spikes WHERE is_alert) AS alert
    LEFT JOIN (FROM ticks WHERE priced) AS trade
        ON trade.session_date = alert.session_date AND trade.token = alert.token
       AND minute <= bucket_start + to_minutes(horizon_minutes)
    GROUP BY alert.session_date, bucket_start, alert.token, horizon_minutes
)
