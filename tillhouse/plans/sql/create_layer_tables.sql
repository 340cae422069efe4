WITH layouts (layer, table_name, column_names, row_count) AS (
    SELECT unnest(['bronze', 'silver']), 'transactions', list(column_name), 0
    FROM (DESCRIBE bronze_txn)
    UNION ALL
    SELECT 'gold', 'fact_transaction',
           ['txn_id', 'customer_id', 'product_id', 'txn_date', 'txn_time', 'shipping_method',
            'payment_method', 'order_status', 'feedback', 'quantity', 'price', 'total_amount',
            'rating', 'batch_id'], 0
    UNION ALL
    SELECT 'gold', 'dim_customer', list(column_name) || ['batch_id'],
           (SELECT count(*) FROM prior_customers)
    FROM (DESCRIBE prior_customers)
    UNION ALL
    SELECT 'gold', 'dim_product', list(column_name) || ['batch_id'],
           (SELECT count(*) FROM prior_products)
    FROM (DESCRIBE prior_products)
), numbered AS (
    SELECT *, unnest(column_names) AS column_name, generate_subscripts(column_names, 1) AS ordinal
    FROM layouts
)
SELECT layer, table_name, column_name, ordinal::INT AS ordinal,
       replace(lower(column_type), 'varchar', 'string') AS data_type, row_count
FROM numbered JOIN (DESCRIBE bronze_txn) USING (column_name)
