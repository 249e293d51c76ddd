"""Jobs: loads, table maintenance and the dashboard's queries, composed from operators."""
