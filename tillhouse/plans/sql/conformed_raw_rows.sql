SELECT * FROM conformed_rows
