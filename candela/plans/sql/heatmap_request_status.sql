-- needs: watchlist_resolve, daily_returns
SELECT h.request_id, h.heatmap_type, coalesce(n.n, 0) AS n_symbols, coalesce(d.n, 0) AS n_with_data,
       CASE WHEN coalesce(d.n, 0) = 0 THEN 'no_data' ELSE 'ok' END AS status
FROM heatmap_requests h
LEFT JOIN (SELECT request_id, count(*) AS n FROM watchlist_resolve GROUP BY 1) n USING (request_id)
LEFT JOIN (
  SELECT h2.request_id, count(DISTINCT w.symbol) AS n
  FROM heatmap_requests h2
  JOIN watchlist_resolve w ON w.request_id = h2.request_id
  JOIN daily_returns r ON r.symbol = w.symbol AND r.date BETWEEN h2.start_date AND h2.end_date
  GROUP BY 1
) d USING (request_id)
