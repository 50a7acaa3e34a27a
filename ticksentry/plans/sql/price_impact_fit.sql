-- uses: minute_bars
WITH points AS (
    SELECT later.token, (later.buy_orders - later.sell_orders) / (later.buy_orders + later.sell_orders) AS x,
           ln(later.vwap / earlier.vwap) AS y
    FROM (FROM minute_bars WHERE vwap > 0 AND buy_orders + sell_orders > 0) AS later
    JOIN (FROM minute_bars WHERE vwap > 0) AS earlier
        ON earlier.session_date = later.session_date AND earlier.token = later.token
       AND earlier.bucket_start = later.bucket_start - INTERVAL 1 MINUTE
)
SELECT token, count(*) AS observations, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY token
HAVING observations >= 5 AND min(x) < max(x)
