-- needs: options_latest
WITH last AS (
  SELECT exchange, symbol, expiry, CAST("timestamp" AS DATE) AS date, CAST(strike AS DOUBLE) AS k, opt_type,
         CAST(arg_max(close, "timestamp") AS DECIMAL(18, 2)) AS price
  FROM options_latest WHERE strike > 0 GROUP BY ALL
), strikes AS (
  SELECT exchange, symbol, expiry, date, k,
         max(price) FILTER (opt_type = 'CE') AS c, max(price) FILTER (opt_type = 'PE') AS p
  FROM last WHERE price > 0 AND date < expiry GROUP BY ALL
), forwards AS (
  SELECT exchange, symbol, expiry, date, first(k + c - p ORDER BY abs(c - p), k) AS f, list(k) AS both_priced
  FROM strikes WHERE c IS NOT NULL AND p IS NOT NULL GROUP BY ALL
), middles AS (
  SELECT *, list_max(list_filter(both_priced, lambda x: x <= f + 1e-9)) AS k0 FROM forwards
), used AS (
  SELECT s.*, f, k0, CASE WHEN k = k0 THEN (c + p) / 2 WHEN k < k0 THEN p ELSE c END AS q
  FROM strikes s JOIN middles USING (exchange, symbol, expiry, date)
  WHERE k0 IS NOT NULL AND CASE WHEN k < k0 THEN p WHEN k > k0 THEN c ELSE 1 END IS NOT NULL
), spread AS (
  SELECT *, lag(k) OVER w AS below, lead(k) OVER w AS above
  FROM used WINDOW w AS (PARTITION BY exchange, symbol, expiry, date ORDER BY k)
), chains AS (
  SELECT exchange, symbol, expiry, date, expiry - date AS days,
         2 * sum(coalesce((above - below) / 2, above - k, k - below) * q / k ** 2) - (any_value(f) / any_value(k0) - 1) ** 2 AS v
  FROM spread GROUP BY ALL HAVING count(*) >= 2
), ends AS (
  SELECT exchange, symbol, date, arg_max({'e': expiry, 'd': days, 'v': v}, expiry) FILTER (days <= 30) AS a,
         arg_min({'e': expiry, 'd': days, 'v': v}, expiry) FILTER (days > 30) AS b
  FROM chains GROUP BY ALL
), v30 AS (
  SELECT *, a.v + (b.v - a.v) * (30 - a.d) / (b.d - a.d) AS v FROM ends WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT exchange, symbol, date, a.e AS near_expiry, b.e AS next_expiry,
       CASE WHEN v >= 0 THEN 100 * sqrt(v * 365 / 30) END AS volatility
FROM v30
