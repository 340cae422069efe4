SELECT sale_date, product_id, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
       sum(total_amount) AS revenue, count(DISTINCT customer_id) AS buyers,
       max(batch_id) AS last_batch_id
FROM dated_sales GROUP BY ALL
