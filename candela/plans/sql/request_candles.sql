-- needs: loading_requests, wall_candles
SELECT DISTINCT ON (r.request_id, c.date, c.open, c.high, c.low, c.close, c.volume)
       r.request_id, r.symbol, c.instrument_token, r.exchange, c.wall AS "timestamp",
       c.open, c.high, c.low, c.close, c.volume
FROM loading_requests r
JOIN wall_candles c
  ON c.instrument_token = r.instrument_token
 AND c.fetched_at >= r.requested_at AND c.fetched_at < r.requested_at + INTERVAL 1 MINUTE
 AND CAST(c.wall AS DATE) BETWEEN r.from_date AND r.to_date
