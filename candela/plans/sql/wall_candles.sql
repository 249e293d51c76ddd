SELECT c.*,
       CASE WHEN regexp_full_match(c.date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]([01]\d|2[0-3]):[0-5]\d')
            THEN try_cast(substr(c.date, 1, 19) AS TIMESTAMP) END AS wall
FROM equity_candles c
