-- uses: ohlc_candles
SELECT session_date, token, count(*) AS traded_minutes, sqrt(sum(step * step)) AS volatility, max(fall) AS max_drawdown
FROM (
    SELECT *, ln(close_price / lag(close_price) OVER so_far) AS step,
           (max(close_price) OVER so_far - close_price) / max(close_price) OVER so_far AS fall
    FROM ohlc_candles
    WINDOW so_far AS (PARTITION BY session_date, token ORDER BY bucket_start)
)
GROUP BY session_date, token
HAVING traded_minutes >= 2
