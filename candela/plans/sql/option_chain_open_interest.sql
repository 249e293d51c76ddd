-- needs: options_latest
WITH days AS (
  SELECT DISTINCT exchange, symbol, expiry, CAST("timestamp" AS DATE) AS date FROM options_latest
), held AS (
  SELECT d.exchange, d.symbol, d.expiry, d.date, o.strike, o.opt_type,
         arg_max(o.oi, o."timestamp") AS oi, max(o."timestamp") AS oi_time
  FROM days d
  JOIN options_latest o
    ON o.exchange = d.exchange AND o.symbol = d.symbol AND o.expiry = d.expiry AND CAST(o."timestamp" AS DATE) <= d.date
  GROUP BY ALL
)
SELECT *, CAST(sum(CASE WHEN opt_type = 'PE' THEN oi ELSE 0 END) OVER w AS DOUBLE)
          / nullif(CAST(sum(CASE WHEN opt_type = 'CE' THEN oi ELSE 0 END) OVER w AS DOUBLE), 0) AS put_call_ratio
FROM held WINDOW w AS (PARTITION BY exchange, symbol, expiry, date)
