SELECT DISTINCT symbol FROM index_lists WHERE list_name = 'VX50'
