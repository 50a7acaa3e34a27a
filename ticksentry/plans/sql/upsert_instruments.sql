-- uses: instrument_updates
SELECT token, coalesce(new.symbol, old.symbol) AS symbol, updated_on, CASE
    WHEN old.token IS NULL THEN 'inserted'
    WHEN new.token IS NOT NULL AND new.symbol IS DISTINCT FROM old.symbol THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM instruments AS old
FULL JOIN (FROM instrument_updates QUALIFY turn = max(turn) OVER (PARTITION BY token)) AS new USING (token)
