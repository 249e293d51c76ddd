-- needs: daily_returns, vx50_symbols, list_industry
SELECT request_id, node_type, id, label, parent, value, avg_return,
       coalesce(nullif(max(CASE WHEN node_type = 'symbol' THEN abs(avg_return) END) OVER (), 0), 1.0) AS color_max
FROM (
  WITH av AS (
    SELECT symbol,
           CAST(sum(CAST(round(daily_return * 100) AS BIGINT)) AS DOUBLE) / nullif(count(daily_return) * 100.0, 0) AS avg_return
    FROM daily_returns
    WHERE symbol IN (SELECT symbol FROM vx50_symbols) AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY symbol
  ), tagged AS (
    SELECT a.*, coalesce(l.industry, 'Other') AS sector, round_even(a.avg_return, 2) + 0.0 AS r
    FROM av a LEFT JOIN (SELECT * FROM list_industry WHERE list_name = 'VX50') l ON l.symbol = a.symbol
  )
  SELECT CAST(0 AS BIGINT) AS request_id, 'symbol' AS node_type, symbol AS id,
         CASE WHEN r IS NULL THEN NULL WHEN r >= 0 THEN symbol || '<br>+' || printf('%.2f', r) || '%'
              ELSE symbol || '<br>' || printf('%.2f', r) || '%' END AS label,
         sector AS parent, CAST(1 AS BIGINT) AS value, avg_return
  FROM tagged
  UNION ALL
  SELECT 0, 'sector', sector, sector, '', count(*), avg(avg_return) FROM tagged GROUP BY sector
)
