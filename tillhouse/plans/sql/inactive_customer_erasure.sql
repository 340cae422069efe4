WITH active AS (
    SELECT DISTINCT customer_id, true AS is_active
    FROM (SELECT customer_id, txn_date FROM source_txn
          UNION SELECT customer_id, txn_date FROM landed_txn
          UNION SELECT customer_id, txn_date FROM bronze_txn)
    WHERE regexp_full_match(txn_date, '\d{4}-\d{2}-\d{2}')
      AND try_cast(txn_date AS DATE) >= DATE '2024-08-17'
), stored (table_name, customer_id, details) AS (
    SELECT 'raw', customer_id, [customer_name, email, phone, address] FROM landed_txn
    UNION ALL SELECT 'bronze', customer_id, [customer_name, email, phone, address] FROM bronze_txn
    UNION ALL SELECT 'silver', customer_id, [customer_name, email, phone, address] FROM sales
    UNION ALL SELECT 'dim_customer', customer_id, [customer_name, email, phone, address] FROM dim_customer
)
SELECT table_name, customer_id, is_active IS NULL AS is_inactive, count(*) AS row_count,
       IF(is_active, 0, sum(list_count(details)))::BIGINT AS erased_values,
       IF(is_active, sum(list_count(details)), 0)::BIGINT AS kept_values
FROM stored LEFT JOIN active USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY table_name, customer_id, is_active
