-- needs: equity_bars, vx50_symbols
WITH bars AS (
  SELECT symbol, "timestamp", close, CAST("timestamp" AS DATE) AS date FROM equity_bars
  WHERE symbol IN (SELECT symbol FROM vx50_symbols) AND close > 0 AND isfinite(close)
), members AS (
  SELECT t."timestamp", t.date, s.symbol,
         (SELECT arg_max(close, b."timestamp") FROM bars b WHERE b.symbol = s.symbol AND b.date < t.date) AS base,
         (SELECT arg_max(close, b."timestamp") FROM bars b WHERE b.symbol = s.symbol AND b."timestamp" <= t."timestamp") AS price
  FROM (SELECT DISTINCT "timestamp", date FROM bars) t, (SELECT DISTINCT symbol FROM bars) s
), minutes AS (
  SELECT "timestamp", date, coalesce(avg(price / base), 1) AS change, count(base) AS members,
         count(*) FILTER (price > base) AS advancing, count(*) FILTER (price < base) AS declining
  FROM members GROUP BY ALL
), days AS (
  SELECT date, arg_max(change, "timestamp") AS closing FROM minutes GROUP BY date
)
SELECT "timestamp", 1000 * change * coalesce((SELECT product(closing) FROM days d WHERE d.date < m.date), 1) AS level,
       change, members, advancing, declining
FROM minutes m
