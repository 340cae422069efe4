SELECT * FROM bronze_txn WHERE total_amount > 0 OR isnan(total_amount)
