-- needs: daily_returns
SELECT symbol,
       CAST(sum(CAST(round(daily_return * 100) AS BIGINT)) AS DOUBLE) / nullif(count(daily_return) * 100.0, 0) AS avg_return,
       count(daily_return) AS n_days
FROM daily_returns
GROUP BY symbol
