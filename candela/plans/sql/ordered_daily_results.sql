-- needs: daily_returns
SELECT * FROM daily_returns
