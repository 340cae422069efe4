SELECT bronze_txn.* FROM bronze_txn JOIN bronze_commits USING (batch_id)
WHERE committed_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
