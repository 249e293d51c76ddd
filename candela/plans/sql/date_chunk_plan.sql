SELECT request_id, CAST(k AS INTEGER) AS chunk_no,
       CAST(from_date + to_days(CAST(k * step AS INTEGER)) AS DATE) AS chunk_start,
       least(CAST(from_date + to_days(CAST(k * step + step AS INTEGER)) AS DATE), to_date) AS chunk_end
FROM (
  SELECT r.*, CASE r.interval WHEN 'minute' THEN 30 WHEN 'hour' THEN 400 WHEN 'day' THEN 2000
              WHEN '3minute' THEN 90 WHEN '5minute' THEN 90 WHEN '10minute' THEN 90
              WHEN '15minute' THEN 180 WHEN '30minute' THEN 180 WHEN '60minute' THEN 400 END AS step
  FROM load_requests r
) r, range(0, CAST(ceil((date_diff('day', from_date, to_date) + 1) / step) AS BIGINT)) AS t(k)
WHERE step IS NOT NULL AND from_date <= to_date
