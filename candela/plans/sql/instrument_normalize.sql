SELECT instrument_token, exchange, tradingsymbol, name, instrument_type, segment,
       exchange || ':' || tradingsymbol AS id,
       CAST(try_strptime(nullif(regexp_replace(expiry, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '%Y-%m-%d') AS DATE) AS expiry,
       strike, lot_size, dump_pos
FROM instrument_dump
