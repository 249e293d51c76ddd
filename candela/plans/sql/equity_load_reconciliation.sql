-- needs: loading_requests, request_candles, equity_bars
SELECT r.request_id, r.symbol,
       coalesce(b.n, 0) AS batch_rows, coalesce(s.n, 0) AS stored_rows,
       coalesce(b.n, 0) = coalesce(s.n, 0) AS matches
FROM loading_requests r
LEFT JOIN (SELECT request_id, count(*) AS n FROM request_candles GROUP BY 1) b USING (request_id)
LEFT JOIN (
  SELECT q.request_id, count(*) AS n
  FROM loading_requests q JOIN equity_bars e
    ON e.symbol = q.symbol AND CAST(e."timestamp" AS DATE) BETWEEN q.from_date AND q.to_date
  GROUP BY 1
) s USING (request_id)
