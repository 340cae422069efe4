SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY txn_id NULLS FIRST) AS row_no, txn_id
FROM landed_txn JOIN loadable_files USING (file_path)
