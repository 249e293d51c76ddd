-- needs: equity_bars
WITH falls AS (
  SELECT symbol, "timestamp", close, max(close) OVER (PARTITION BY symbol ORDER BY "timestamp") AS peak
  FROM equity_bars WHERE close > 0
), found AS (
  SELECT symbol, arg_min(close, "timestamp") AS first_close, arg_max(close, "timestamp") AS last_close,
         max((peak - close) / peak * 100) AS max_drawdown
  FROM falls GROUP BY symbol
)
SELECT symbol, first_close, last_close, (last_close - first_close) / first_close * 100 AS total_return, max_drawdown,
       CASE WHEN max_drawdown > 0 THEN
         (SELECT min("timestamp") FROM falls f WHERE f.symbol = found.symbol AND (peak - close) / peak * 100 = max_drawdown)
       END AS trough_time
FROM found
