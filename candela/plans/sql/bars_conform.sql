-- needs: request_candles
SELECT * FROM request_candles
