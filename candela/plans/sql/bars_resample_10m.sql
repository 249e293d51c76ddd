-- needs: equity_bars
SELECT symbol, window_start, window_start + INTERVAL 600 SECOND AS window_end,
       arg_min(open, "timestamp") AS open, max(high) AS high, min(low) AS low,
       arg_max(close, "timestamp") AS close, sum(volume) AS volume, count(*) AS n_bars
FROM (
  SELECT *, make_timestamp(CAST(floor(epoch_us("timestamp") / (600 * CAST(1000000 AS BIGINT))) AS BIGINT) * 600 * CAST(1000000 AS BIGINT)) AS window_start
  FROM equity_bars
)
GROUP BY symbol, window_start
