SELECT * EXCLUDE (inserted_at)
FROM source_txn ANTI JOIN bronze_txn USING (txn_id) ANTI JOIN landed_txn USING (txn_id)
WHERE txn_id IS NOT NULL AND (txn_date IS NULL OR txn_date <= '2025-08-16')
