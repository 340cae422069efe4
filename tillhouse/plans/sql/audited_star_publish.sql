WITH candidates AS (
    SELECT * FROM sales SEMI JOIN bronze_commits USING (batch_id)
), originals AS (
    SELECT * EXCLUDE (batch_id), min(batch_id) AS first_batch_id FROM candidates GROUP BY ALL
), figures AS (
    SELECT c.batch_id, coalesce(batch_rows, 0) AS bronze_rows,
           (SELECT count(*) FROM candidates s WHERE s.batch_id = c.batch_id) AS sale_count,
           (SELECT count(*) FROM originals WHERE first_batch_id = c.batch_id) AS original_sales
    FROM bronze_commits c LEFT JOIN batch_sizes USING (batch_id)
), audits AS (
    SELECT batch_id, bronze_rows, sale_count, sale_count - original_sales AS replayed_sales,
           CASE WHEN 5 * sale_count < 4 * bronze_rows THEN 'too_many_rejects'
                WHEN 2 * replayed_sales > sale_count THEN 'mostly_replayed'
                ELSE 'published' END AS verdict
    FROM figures
), facts AS (
    SELECT candidates.* FROM candidates JOIN audits USING (batch_id) WHERE verdict = 'published'
), customers AS (
    SELECT min(batch_id) AS since FROM facts ANTI JOIN prior_customers USING (customer_id)
    GROUP BY customer_id
), products AS (
    SELECT min(batch_id) AS since FROM facts ANTI JOIN prior_products USING (product_id)
    GROUP BY product_id
)
SELECT *, (SELECT count(*) FROM facts WHERE facts.batch_id = audits.batch_id) AS fact_rows,
       (SELECT count(*) FROM customers WHERE since = batch_id) AS new_customers,
       (SELECT count(*) FROM products WHERE since = batch_id) AS new_products
FROM audits
