SELECT batch_id, batch_rows AS bronze_rows, count(txn_id) AS silver_rows, count(txn_id) AS fact_rows,
       (SELECT count(*) FROM dim_customer d WHERE d.batch_id = b.batch_id) AS new_customers,
       (SELECT count(*) FROM dim_product d WHERE d.batch_id = b.batch_id) AS new_products,
       coalesce(sum(total_amount), 0) AS revenue
FROM batch_sizes b LEFT JOIN sales USING (batch_id)
GROUP BY batch_id, batch_rows
