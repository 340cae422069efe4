SELECT DISTINCT * FROM bronze_txn
