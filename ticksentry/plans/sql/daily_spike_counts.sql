-- uses: trade_spikes
SELECT session_date, token, count(*) AS day_spikes FROM trade_spikes GROUP BY ALL
