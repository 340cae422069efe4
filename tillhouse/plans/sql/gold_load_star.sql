SELECT txn_id, customer_id, product_id, txn_date, txn_time, shipping_method, payment_method,
       order_status, feedback, quantity, price, total_amount, rating, s.batch_id, c.country, p.category
FROM sales s JOIN dim_customer c USING (customer_id) JOIN dim_product p USING (product_id)
