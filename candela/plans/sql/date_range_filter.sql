-- needs: equity_bars
SELECT * FROM equity_bars WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2024-01-03' AND DATE '2024-02-15'
