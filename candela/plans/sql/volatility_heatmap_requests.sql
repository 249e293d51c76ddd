-- needs: watchlist_resolve, daily_volatility
SELECT request_id, symbol, date_label, volatility FROM (
  WITH sub AS (
    SELECT h.request_id, d.*
    FROM heatmap_requests h
    JOIN watchlist_resolve w ON w.request_id = h.request_id
    JOIN daily_volatility d ON d.symbol = w.symbol AND d.date BETWEEN h.start_date AND h.end_date
    WHERE h.heatmap_type = 'volatility'
  )
  SELECT s.request_id, s.symbol, strftime(t.date, '%Y-%m-%d') AS date_label, v.volatility
  FROM (SELECT DISTINCT request_id, symbol FROM sub) s
  JOIN (SELECT DISTINCT request_id, date FROM sub) t ON t.request_id = s.request_id
  LEFT JOIN sub v ON v.request_id = s.request_id AND v.symbol = s.symbol AND v.date = t.date
)
