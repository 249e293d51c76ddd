SELECT instrument_token, exchange, tradingsymbol, exchange || ':' || tradingsymbol AS id, segment, dump_pos
FROM instrument_dump WHERE instrument_type = 'EQ'
