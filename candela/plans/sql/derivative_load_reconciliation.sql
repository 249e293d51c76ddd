-- needs: futures_latest, options_latest
SELECT 'future_bars' AS "table", d.load_id, d.fetched_at, d.delivered, d.distinct_keys,
       coalesce(w.n, 0) AS surviving, d.distinct_keys - coalesce(w.n, 0) AS superseded
FROM (SELECT load_id, max(fetched_at) AS fetched_at, count(*) AS delivered,
             count(DISTINCT (symbol, expiry, "timestamp")) AS distinct_keys
      FROM future_bars GROUP BY load_id) d
LEFT JOIN (SELECT load_id, count(*) AS n FROM futures_latest GROUP BY load_id) w USING (load_id)
UNION ALL
SELECT 'option_bars', d.load_id, d.fetched_at, d.delivered, d.distinct_keys,
       coalesce(w.n, 0), d.distinct_keys - coalesce(w.n, 0)
FROM (SELECT load_id, max(fetched_at) AS fetched_at, count(*) AS delivered,
             count(DISTINCT (exchange, symbol, expiry, strike, opt_type, "timestamp")) AS distinct_keys
      FROM option_bars GROUP BY load_id) d
LEFT JOIN (SELECT load_id, count(*) AS n FROM options_latest GROUP BY load_id) w USING (load_id)
