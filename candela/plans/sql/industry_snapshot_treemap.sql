-- needs: daily_returns, vx50_symbols, list_industry
SELECT date, level, industry, symbol, weight, daily_return FROM (
  WITH snap AS (
    SELECT * FROM daily_returns
    WHERE symbol IN (SELECT symbol FROM vx50_symbols)
      AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND date = (SELECT max(date) FROM daily_returns
                  WHERE symbol IN (SELECT symbol FROM vx50_symbols)
                    AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
  ), tagged AS (
    SELECT s.*, coalesce(l.industry, 'Other') AS industry
    FROM snap s LEFT JOIN (SELECT * FROM list_industry WHERE list_name = 'VX100') l ON l.symbol = s.symbol
  )
  SELECT date, 'symbol' AS level, industry, symbol, CAST(1 AS BIGINT) AS weight, daily_return FROM tagged
  UNION ALL
  SELECT max(date), 'industry', industry, NULL, count(*),
         CAST(sum(CAST(round(daily_return * 100) AS BIGINT)) AS DOUBLE) / nullif(count(daily_return) * 100.0, 0)
  FROM tagged GROUP BY industry
)
