SELECT * EXCLUDE (misfit_column) FROM conformed_rows ANTI JOIN file_ledger USING (file_path)
WHERE misfit_column IS NULL
