-- needs: futures_latest
SELECT * EXCLUDE (load_id) FROM futures_latest
