SELECT customer_id, count(*) AS sale_count, sum(total_amount) AS revenue,
       min(sold_at) AS first_sale_at, max(sold_at) AS last_sale_at,
       last(product_id ORDER BY sold_at, txn_id, product_id) AS last_product_id
FROM timed_source_sales GROUP BY customer_id
