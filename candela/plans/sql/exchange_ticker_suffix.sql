SELECT instrument_token, exchange, tradingsymbol,
       tradingsymbol || CASE exchange WHEN 'NSE' THEN '.NS' WHEN 'BSE' THEN '.BO' WHEN 'MCX' THEN '.MCX' END AS ticker
FROM instrument_dump WHERE instrument_type = 'EQ'
