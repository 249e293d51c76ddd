-- needs: equity_bars
WITH bars AS (
  SELECT symbol, "timestamp", close, row_number() OVER w AS n, lead(close) OVER w AS following,
         sum(CAST(round(close * 100) AS BIGINT)) OVER (PARTITION BY symbol ORDER BY "timestamp") AS total
  FROM equity_bars WHERE close > 0 AND isfinite(close)
  WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp")
), spans AS (
  SELECT unnest([5, 10, 20, 50, 100, 200]) AS span
), means AS (
  SELECT b.symbol, b.n, span, (b.total - coalesce(e.total, 0)) AS total
  FROM bars b CROSS JOIN spans LEFT JOIN bars e ON e.symbol = b.symbol AND e.n = b.n - span
  WHERE b.n >= span
), steps AS (
  SELECT b.symbol, b.n, b.close, b.following, f.span AS fast, s.span AS slow, f.total * s.span > s.total * f.span AS held
  FROM bars b
  JOIN means f ON f.symbol = b.symbol AND f.n = b.n
  JOIN means s ON s.symbol = b.symbol AND s.n = b.n AND f.span < s.span
  WHERE b.following IS NOT NULL
), marked AS (
  SELECT *, lag(held, 1, false) OVER (PARTITION BY symbol, fast, slow ORDER BY n) AS held_before FROM steps
)
SELECT symbol, fast, slow, coalesce(product(following / close) FILTER (held), 1) AS strategy_factor,
       arg_max(following, n) / arg_min(close, n) AS hold_factor, count(*) FILTER (held) AS bars_held,
       count(*) FILTER (held AND NOT held_before) AS trades
FROM marked GROUP BY symbol, fast, slow
