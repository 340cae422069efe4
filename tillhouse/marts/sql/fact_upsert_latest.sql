SELECT txn_id, customer_id, product_id, txn_date, txn_time, shipping_method, payment_method,
       order_status, feedback, quantity, price, total_amount, rating, batch_id,
       min(batch_id) OVER (PARTITION BY txn_id) AS first_batch_id
FROM sales
QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY (batch_id, customer_id, product_id, txn_date, txn_time, shipping_method, payment_method,
              order_status, feedback, quantity, price, total_amount, rating) DESC) = 1
