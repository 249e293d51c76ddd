-- needs: futures_latest
WITH days AS (
  SELECT symbol, expiry, CAST("timestamp" AS DATE) AS date, arg_max(close, "timestamp") AS close,
         CAST(sum(volume) AS BIGINT) AS volume, arg_max(oi, "timestamp") AS oi
  FROM futures_latest GROUP BY ALL
), front AS (
  SELECT *, lag(expiry) OVER w AS old_expiry, lag(date) OVER w AS old_date, lag(close) OVER w AS old_close
  FROM days d
  WHERE expiry = (SELECT min(e.expiry) FROM days e WHERE e.symbol = d.symbol AND e.expiry >= d.date)
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
), rolls AS (
  SELECT symbol, date, old_close,
         (SELECT arg_max(d.close, d.date) FROM days d
          WHERE d.symbol = f.symbol AND d.expiry = f.expiry AND d.date <= f.old_date) AS new_close
  FROM front f WHERE expiry <> old_expiry
)
SELECT symbol, date, expiry, close, volume, oi, coalesce(expiry <> old_expiry, false) AS rolled,
       close * coalesce((SELECT product(CASE WHEN r.new_close <> 0 AND r.old_close <> 0 THEN r.new_close / r.old_close ELSE 1 END)
                         FROM rolls r WHERE r.symbol = f.symbol AND r.date > f.date), 1) AS adjusted_close
FROM front f
