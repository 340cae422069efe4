SELECT dimension_name, member_key, count(*) AS fact_rows, sum(total_amount) AS revenue,
       min(batch_id) AS first_batch_id
FROM (
    SELECT 'customer' AS dimension_name, customer_id::VARCHAR AS member_key, total_amount, batch_id
    FROM sales ANTI JOIN prior_customers USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, total_amount, batch_id
    FROM sales ANTI JOIN prior_products USING (product_id)
) GROUP BY ALL
