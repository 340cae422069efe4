SELECT txn_id, 'updated' AS change_kind
FROM (
    SELECT * EXCLUDE (inserted_at) FROM source_txn EXCEPT SELECT * EXCLUDE (batch_id) FROM bronze_txn
) SEMI JOIN bronze_txn USING (txn_id)
UNION
SELECT txn_id, 'deleted'
FROM bronze_txn JOIN real_dates USING (txn_date) ANTI JOIN source_txn USING (txn_id)
WHERE txn_id IS NOT NULL AND sale_date >= DATE '2025-05-01'
