-- needs: request_averages, list_industry
SELECT request_id, node_type, id, label, parent, value, avg_return FROM (
  WITH tagged AS (
    SELECT a.*, coalesce(l.industry, 'Other') AS sector,
           round_even(a.avg_return, 2) + 0.0 AS r
    FROM request_averages a
    LEFT JOIN (SELECT * FROM list_industry WHERE list_name = 'VX50') l ON l.symbol = a.symbol
  )
  SELECT request_id, 'symbol' AS node_type, symbol AS id,
         CASE WHEN r IS NULL THEN NULL WHEN r >= 0 THEN symbol || '<br>+' || printf('%.2f', r) || '%'
              ELSE symbol || '<br>' || printf('%.2f', r) || '%' END AS label,
         sector AS parent, CAST(1 AS BIGINT) AS value, avg_return
  FROM tagged
  UNION ALL
  SELECT request_id, 'sector', sector, sector, '', count(*), avg(avg_return)
  FROM tagged GROUP BY request_id, sector
)
