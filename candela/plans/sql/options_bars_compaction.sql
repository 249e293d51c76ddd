-- needs: options_latest
SELECT * EXCLUDE (load_id) FROM options_latest
