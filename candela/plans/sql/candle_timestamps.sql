-- needs: wall_candles
SELECT DISTINCT date, wall AS "timestamp", CAST(wall AS DATE) AS trade_date,
       CAST(year(wall) * 100 + month(wall) AS INTEGER) AS yyyymm,
       strftime(CAST(wall AS DATE), '%Y-%m-%d') AS date_label
FROM wall_candles
