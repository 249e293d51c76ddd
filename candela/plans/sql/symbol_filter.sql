-- needs: equity_bars, vx50_symbols
SELECT * FROM equity_bars WHERE symbol IN (SELECT symbol FROM vx50_symbols)
