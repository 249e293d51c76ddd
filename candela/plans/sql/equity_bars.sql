-- needs: loading_requests, wall_candles
SELECT symbol, instrument_token, exchange, wall AS "timestamp", open, high, low, close, volume,
       CAST(year(wall) * 100 + month(wall) AS INTEGER) AS yyyymm
FROM (
  SELECT v.*, row_number() OVER (
           PARTITION BY symbol, wall
           ORDER BY fetched_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
                    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                    instrument_token, exchange) AS rn
  FROM (
    SELECT DISTINCT r.symbol, r.exchange, c.instrument_token, c.wall, c.open, c.high, c.low,
           c.close, c.volume, c.fetched_at
    FROM loading_requests r
    JOIN wall_candles c
      ON c.instrument_token = r.instrument_token
     AND CAST(c.wall AS DATE) BETWEEN r.from_date AND r.to_date
  ) v
) WHERE rn = 1
