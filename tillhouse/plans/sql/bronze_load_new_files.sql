SELECT * EXCLUDE (misfit_column) FROM conformed_rows JOIN loadable_files USING (file_path)
