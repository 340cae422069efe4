SELECT * EXCLUDE (inserted_at), 1::BIGINT AS batch_id FROM source_txn
