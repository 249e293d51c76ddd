-- needs: loading_requests, wall_candles
SELECT DISTINCT r.symbol, c.instrument_token, r.exchange, c.wall AS "timestamp", c.open, c.high, c.low,
       c.close, c.volume, CAST(year(c.wall) * 100 + month(c.wall) AS INTEGER) AS yyyymm, c.fetched_at
FROM loading_requests r
JOIN wall_candles c
  ON c.instrument_token = r.instrument_token AND CAST(c.wall AS DATE) BETWEEN r.from_date AND r.to_date
