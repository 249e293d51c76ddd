-- needs: token_resolution
SELECT r.*, t.instrument_token
FROM load_requests r
JOIN token_resolution t ON t.symbol = r.symbol AND t.exchange = r.exchange
WHERE r.interval = 'minute' AND r.from_date <= r.to_date AND t.instrument_token IS NOT NULL
