-- needs: loading_requests, wall_candles
WITH served AS (
  SELECT DISTINCT ON (symbol, wall, fetched_at) symbol, wall, fetched_at,
         {'instrument_token': c.instrument_token, 'exchange': r.exchange, 'open': c.open, 'high': c.high, 'low': c.low,
          'close': c.close, 'volume': c.volume} AS bar
  FROM loading_requests r
  JOIN wall_candles c ON c.instrument_token = r.instrument_token AND CAST(c.wall AS DATE) BETWEEN r.from_date AND r.to_date
  ORDER BY symbol, wall, fetched_at, c.close DESC NULLS LAST, c.volume DESC NULLS LAST, c.open DESC NULLS LAST,
           c.high DESC NULLS LAST, c.low DESC NULLS LAST, c.instrument_token, r.exchange
), changed AS (
  SELECT * FROM served
  QUALIFY bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY symbol, wall ORDER BY fetched_at)
)
SELECT symbol, wall AS "timestamp", fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY symbol, wall ORDER BY fetched_at) AS valid_to, unnest(bar)
FROM changed
