-- needs: date_chunk_plan
-- needs: loading_requests, wall_candles
SELECT r.request_id, r.symbol, c.instrument_token, r.exchange, c.wall AS "timestamp",
       c.open, c.high, c.low, c.close, c.volume, ch.chunk_no
FROM loading_requests r
JOIN date_chunk_plan ch ON ch.request_id = r.request_id
JOIN wall_candles c
  ON c.instrument_token = r.instrument_token
 AND c.fetched_at >= r.requested_at AND c.fetched_at < r.requested_at + INTERVAL 1 MINUTE
 AND CAST(c.wall AS DATE) BETWEEN ch.chunk_start AND ch.chunk_end
