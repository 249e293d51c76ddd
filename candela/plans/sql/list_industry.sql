SELECT list_name, symbol, nullif(arg_max(industry, row_pos), '') AS industry,
       arg_max(company_name, row_pos) AS company
FROM index_lists
GROUP BY list_name, symbol
