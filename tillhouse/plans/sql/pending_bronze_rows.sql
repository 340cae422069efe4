SELECT * FROM bronze_txn SEMI JOIN pending_commits USING (batch_id)
