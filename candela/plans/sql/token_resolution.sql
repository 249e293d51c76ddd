SELECT p.symbol, p.exchange,
       CASE WHEN b.symbol IS NULL OR b.instrument_token = 0 THEN 'none'
            WHEN b.kind = 0 THEN 'exact' ELSE 'fallback' END AS match_kind,
       CASE WHEN b.instrument_token <> 0 THEN b.instrument_token END AS instrument_token,
       b.tradingsymbol
FROM (SELECT DISTINCT symbol, exchange FROM load_requests) p
LEFT JOIN (
  SELECT * FROM (
    SELECT q.symbol, q.exchange, i.instrument_token, i.tradingsymbol,
           CASE WHEN i.tradingsymbol = q.symbol THEN 0 ELSE 1 END AS kind,
           row_number() OVER (PARTITION BY q.symbol, q.exchange
                              ORDER BY CASE WHEN i.tradingsymbol = q.symbol THEN 0 ELSE 1 END, i.dump_pos) AS rn
    FROM (SELECT DISTINCT symbol, exchange FROM load_requests) q
    JOIN instrument_dump i
      ON i.exchange = q.exchange AND i.instrument_type = 'EQ'
     AND (i.tradingsymbol = q.symbol OR strpos(i.tradingsymbol, q.symbol || '-') > 0)
  ) WHERE rn = 1
) b ON b.symbol = p.symbol AND b.exchange = p.exchange
