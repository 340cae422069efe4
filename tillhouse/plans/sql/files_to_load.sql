SELECT *, (SELECT count(*) FROM landed_txn l WHERE l.file_path = f.file_path) AS row_count
FROM new_files f
