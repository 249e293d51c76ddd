-- needs: daily_returns
SELECT * FROM daily_returns WHERE date = (SELECT max(date) FROM daily_returns)
