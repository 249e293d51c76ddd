-- needs: equity_bars
SELECT symbol, CAST("timestamp" AS DATE) AS date,
       min("timestamp") AS first_bar, max("timestamp") AS last_bar,
       arg_min(close, "timestamp") AS open_price, arg_max(close, "timestamp") AS close_price,
       count(*) AS n_bars
FROM equity_bars
GROUP BY 1, 2
