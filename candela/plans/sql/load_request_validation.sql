SELECT request_id,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reason
FROM (
  SELECT request_id,
         CASE WHEN NOT coalesce(interval IN ('minute', '3minute', '5minute', '10minute', '15minute',
                                             '30minute', '60minute', 'hour', 'day'), false) THEN 'interval'
              WHEN NOT coalesce(from_date <= to_date, false) THEN 'range'
              WHEN coalesce(trim(symbol), '') = '' THEN 'symbol' END AS reason
  FROM load_requests
)
