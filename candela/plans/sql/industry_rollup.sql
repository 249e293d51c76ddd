-- needs: latest_day_snapshot, list_industry
SELECT date, level, industry, symbol, weight, daily_return FROM (
  SELECT t.date, 'symbol' AS level, coalesce(l.industry, 'Other') AS industry, t.symbol,
         CAST(1 AS BIGINT) AS weight, t.daily_return
  FROM latest_day_snapshot t
  LEFT JOIN (SELECT * FROM list_industry WHERE list_name = 'VX100') l ON l.symbol = t.symbol
  UNION ALL
  SELECT max(t.date), 'industry', coalesce(l.industry, 'Other'), NULL, count(*),
         CAST(sum(CAST(round(t.daily_return * 100) AS BIGINT)) AS DOUBLE) / nullif(count(t.daily_return) * 100.0, 0)
  FROM latest_day_snapshot t
  LEFT JOIN (SELECT * FROM list_industry WHERE list_name = 'VX100') l ON l.symbol = t.symbol
  GROUP BY coalesce(l.industry, 'Other')
)
