-- needs: futures_latest, equity_bars
SELECT f.symbol, f.expiry, f."timestamp", f.close, s."timestamp" AS spot_time, s.close AS spot_close,
       f.close - s.close AS basis, (f.close - s.close) / s.close * 100 AS basis_pct
FROM (SELECT *, CAST("timestamp" AS DATE) AS date FROM futures_latest) f
ASOF LEFT JOIN (SELECT *, CAST("timestamp" AS DATE) AS date FROM equity_bars WHERE close > 0) s
  ON f.symbol = s.symbol AND f.date = s.date AND f."timestamp" >= s."timestamp"
