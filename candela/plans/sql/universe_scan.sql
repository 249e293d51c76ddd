SELECT * FROM index_lists
