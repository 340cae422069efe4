SELECT txn_id, customer_id, product_id, txn_date, txn_time, shipping_method, payment_method,
       order_status, feedback, quantity, price, total_amount, rating, batch_id
FROM sales
