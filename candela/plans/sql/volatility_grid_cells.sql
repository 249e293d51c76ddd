-- needs: daily_volatility
SELECT s.symbol, strftime(d.date, '%Y-%m-%d') AS date_label, v.volatility
FROM (SELECT DISTINCT symbol FROM daily_volatility) s
CROSS JOIN (SELECT DISTINCT date FROM daily_volatility) d
LEFT JOIN daily_volatility v ON v.symbol = s.symbol AND v.date = d.date
ORDER BY 1, 2
