-- needs: token_resolution
SELECT r.request_id, r.symbol, r.exchange,
       CASE WHEN r.interval IS DISTINCT FROM 'minute' THEN 'unsupported_interval'
            WHEN NOT coalesce(r.from_date <= r.to_date, false) THEN 'reversed_range'
            ELSE 'unresolved' END AS reason
FROM load_requests r
LEFT JOIN token_resolution t ON t.symbol = r.symbol AND t.exchange = r.exchange
WHERE r.interval IS DISTINCT FROM 'minute' OR NOT coalesce(r.from_date <= r.to_date, false)
   OR t.instrument_token IS NULL
