-- needs: daily_open_close
SELECT symbol, date, open_price, close_price,
       round_even((close_price - open_price) / nullif(open_price, 0) * 100, 2) + 0.0 AS daily_return
FROM daily_open_close
ORDER BY symbol, date
