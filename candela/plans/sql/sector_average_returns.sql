-- needs: average_return, sector_enrich
SELECT s.sector, count(*) AS n_symbols, count(a.avg_return) AS n_with_return, avg(a.avg_return) AS mean_return
FROM average_return a JOIN sector_enrich s USING (symbol)
GROUP BY s.sector
