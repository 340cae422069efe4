SELECT * EXCLUDE (inserted_at), max(txn_date) OVER () AS next_watermark
FROM source_txn WHERE txn_date > '2025-08-16'
