-- needs: equity_bars
SELECT symbol, CAST("timestamp" AS DATE) AS date,
       round_even(stddev_pop(close) / nullif(avg(close), 0) * 100, 2) + 0.0 AS volatility
FROM equity_bars
GROUP BY 1, 2
ORDER BY 1, 2
