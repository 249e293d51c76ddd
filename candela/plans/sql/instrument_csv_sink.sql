-- needs: instrument_normalize
SELECT * FROM instrument_normalize
