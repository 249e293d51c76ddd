-- needs: equity_bars
SELECT * FROM equity_bars
