WITH committed AS (
    SELECT txn_id, batch_id, committed_at FROM bronze_txn JOIN bronze_commits USING (batch_id)
), in_source AS (
    SELECT txn_id, min(inserted_at) AS inserted_at FROM source_txn GROUP BY txn_id
), in_files AS (
    SELECT txn_id, true AS landed FROM landed_txn UNION SELECT txn_id, true FROM bronze_txn
), paths AS (
    SELECT txn_id, list(file_path ORDER BY file_path) AS file_paths
    FROM (SELECT txn_id, file_path FROM landed_txn
          UNION SELECT txn_id, file_path FROM committed JOIN file_ledger USING (batch_id))
    GROUP BY txn_id
), in_bronze AS (
    SELECT txn_id, min(batch_id) AS first_batch_id, arg_min(committed_at, batch_id) AS bronze_at
    FROM committed GROUP BY txn_id
), in_silver AS (
    SELECT txn_id, true AS clean, min(h.committed_at) AS silver_at
    FROM sales SEMI JOIN bronze_commits USING (batch_id)
    LEFT JOIN load_history h ON h.table_name = 'silver' AND h.batch_id >= sales.batch_id
    GROUP BY txn_id
)
SELECT txn_id,
       CASE WHEN silver_at IS NOT NULL THEN 'silver' WHEN clean THEN 'awaiting_silver'
            WHEN first_batch_id IS NOT NULL THEN 'rejected' WHEN landed THEN 'awaiting_bronze'
            ELSE 'source_only' END AS stage,
       inserted_at, coalesce(file_paths, []) AS file_paths, first_batch_id, bronze_at, silver_at
FROM in_source FULL JOIN in_files USING (txn_id)
LEFT JOIN paths USING (txn_id) LEFT JOIN in_bronze USING (txn_id) LEFT JOIN in_silver USING (txn_id)
WHERE txn_id IS NOT NULL
