SELECT * EXCLUDE (inserted_at) FROM source_txn WHERE txn_date > '2025-08-16'
