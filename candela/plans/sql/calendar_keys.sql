-- needs: candle_timestamps
SELECT * FROM candle_timestamps
