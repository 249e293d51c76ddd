-- needs: daily_returns, vx50_symbols
SELECT * FROM daily_returns
WHERE symbol IN (SELECT symbol FROM vx50_symbols)
  AND date BETWEEN DATE '2024-01-03' AND DATE '2024-02-15'
