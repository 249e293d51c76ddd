-- needs: equity_bars, futures_latest, options_latest
SELECT "table", yyyymm, count(*) AS n_bars, count(DISTINCT symbol) AS n_symbols, min("timestamp") AS first_bar,
       max("timestamp") AS last_bar, CAST(sum(volume) AS BIGINT) AS volume
FROM (
  SELECT 'equity' AS "table", yyyymm, symbol, "timestamp", volume FROM equity_bars
  UNION ALL SELECT 'futures', yyyymm, symbol, "timestamp", volume FROM futures_latest
  UNION ALL SELECT 'options', yyyymm, symbol, "timestamp", volume FROM options_latest
)
GROUP BY ALL
