SELECT * FROM instrument_dump
