SELECT file_path, batch_id FROM file_ledger UNION ALL SELECT file_path, batch_id FROM loadable_files
