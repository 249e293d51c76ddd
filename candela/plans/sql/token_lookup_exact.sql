-- needs: token_resolution
SELECT * FROM token_resolution WHERE match_kind = 'exact'
