-- needs: request_returns
SELECT request_id, symbol,
       CAST(sum(CAST(round(daily_return * 100) AS BIGINT)) AS DOUBLE) / nullif(count(daily_return) * 100.0, 0) AS avg_return
FROM request_returns GROUP BY request_id, symbol
