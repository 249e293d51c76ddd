-- needs: loading_requests, equity_bars
WITH days AS (
  SELECT DISTINCT r.symbol, t.date
  FROM loading_requests r
  JOIN (SELECT DISTINCT CAST("timestamp" AS DATE) AS date FROM equity_bars) t ON t.date BETWEEN r.from_date AND r.to_date
), minutes AS (
  SELECT symbol, date, date + INTERVAL '9 hours 15 minutes' + to_minutes(m) AS minute
  FROM days, range(375) AS x(m)
), missing AS (
  SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY symbol, date ORDER BY minute)) AS run
  FROM minutes m
  ANTI JOIN (SELECT symbol, date_trunc('minute', "timestamp") AS minute FROM equity_bars) b USING (symbol, minute)
)
SELECT symbol, date, min(minute) AS gap_start, max(minute) AS gap_end, count(*) AS missing_minutes
FROM missing GROUP BY symbol, date, run
