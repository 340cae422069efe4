SELECT * FROM bronze_txn SEMI JOIN bronze_commits USING (batch_id)
