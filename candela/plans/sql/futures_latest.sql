SELECT symbol, instrument_token, expiry, "timestamp", open, high, low, close, volume, oi,
       CAST(year("timestamp") * 100 + month("timestamp") AS INTEGER) AS yyyymm, load_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, expiry, "timestamp"
      ORDER BY fetched_at DESC NULLS LAST, load_id DESC NULLS LAST, close DESC NULLS LAST,
               volume DESC NULLS LAST, oi DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, instrument_token) AS rn
  FROM future_bars
) WHERE rn = 1
