-- needs: average_return, return_labels, sector_enrich
SELECT 'symbol' AS node_type, a.symbol AS id, l.label, s.sector AS parent, CAST(1 AS BIGINT) AS value, a.avg_return
FROM average_return a JOIN return_labels l USING (symbol) JOIN sector_enrich s USING (symbol)
UNION ALL
SELECT 'sector', s.sector, s.sector, '', count(*), avg(a.avg_return)
FROM average_return a JOIN sector_enrich s USING (symbol)
GROUP BY s.sector
