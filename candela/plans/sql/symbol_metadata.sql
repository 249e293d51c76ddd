-- needs: list_industry
SELECT list_name, symbol, company, 'Other' AS sector, industry FROM list_industry
