-- needs: equity_bars, list_industry
SELECT s.symbol, l.industry
FROM (SELECT DISTINCT symbol FROM equity_bars) s
LEFT JOIN (SELECT * FROM list_industry WHERE list_name = 'VX100') l ON l.symbol = s.symbol
