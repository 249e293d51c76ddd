-- needs: equity_bars, list_industry
SELECT s.symbol, coalesce(l.industry, 'Other') AS sector
FROM (SELECT DISTINCT symbol FROM equity_bars) s
LEFT JOIN (SELECT * FROM list_industry WHERE list_name = 'VX50') l ON l.symbol = s.symbol
