-- needs: futures_latest
SELECT symbol, expiry, date, open_price, close_price,
       CASE WHEN open_price <> 0 THEN round_even((close_price - open_price) / open_price * 100, 2) + 0.0 END AS daily_return
FROM (
  SELECT symbol, expiry, CAST("timestamp" AS DATE) AS date,
         arg_min(close, "timestamp") AS open_price, arg_max(close, "timestamp") AS close_price
  FROM futures_latest GROUP BY ALL
)
