SELECT * FROM complete_rows
