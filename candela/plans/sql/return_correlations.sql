-- needs: daily_open_close
WITH returns AS (
  SELECT symbol, date, (close_price - open_price) / open_price AS r FROM daily_open_close WHERE open_price <> 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
       CASE WHEN max(a.r) - min(a.r) > 1e-12 AND max(b.r) - min(b.r) > 1e-12 THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 2
