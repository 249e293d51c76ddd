-- needs: watchlist_resolve, daily_returns
SELECT h.request_id, d.*
FROM heatmap_requests h
JOIN watchlist_resolve w ON w.request_id = h.request_id
JOIN daily_returns d ON d.symbol = w.symbol AND d.date BETWEEN h.start_date AND h.end_date
WHERE h.heatmap_type = 'returns'
