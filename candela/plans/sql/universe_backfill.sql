-- needs: universe_token_resolution, wall_candles
SELECT symbol, instrument_token, exchange, wall AS "timestamp", open, high, low, close, volume,
       CAST(year(wall) * 100 + month(wall) AS INTEGER) AS yyyymm
FROM (
  SELECT r.symbol, 'NSE' AS exchange, c.*, row_number() OVER (
           PARTITION BY r.symbol, c.wall
           ORDER BY c.fetched_at DESC NULLS LAST, c.close DESC NULLS LAST, c.volume DESC NULLS LAST,
                    c.open DESC NULLS LAST, c.high DESC NULLS LAST, c.low DESC NULLS LAST) AS rn
  FROM universe_token_resolution r
  JOIN wall_candles c
    ON c.instrument_token = r.instrument_token
   AND CAST(c.wall AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
) WHERE rn = 1
