SELECT count(*) AS row_count, coalesce(max(txn_date), '2025-08-16') AS next_watermark
FROM source_txn WHERE txn_date > '2025-08-16'
