-- needs: equity_bars_month_read
SELECT * FROM equity_bars_month_read
