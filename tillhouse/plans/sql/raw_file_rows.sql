SELECT * EXCLUDE (inserted_at), 1::BIGINT AS extract_no FROM source_txn
