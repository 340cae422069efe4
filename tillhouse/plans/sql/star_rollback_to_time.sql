WITH stages AS (
    SELECT unnest(['loaded', 'rolled_back', 'reloaded']) AS stage
), held AS (
    SELECT stage, sales.*
    FROM stages, sales SEMI JOIN bronze_commits USING (batch_id)
    WHERE stage <> 'rolled_back' OR batch_id <= (
        SELECT max(batch_id) FROM bronze_commits
        WHERE committed_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
)
SELECT stage, max(batch_id) AS last_batch_id, count(batch_id) AS fact_rows,
       coalesce(sum(total_amount), 0) AS revenue,
       (SELECT count(*) FROM prior_customers) + count(DISTINCT customer_id)
           FILTER (customer_id NOT IN (SELECT customer_id FROM prior_customers)) AS customers,
       (SELECT count(*) FROM prior_products) + count(DISTINCT product_id)
           FILTER (product_id NOT IN (SELECT product_id FROM prior_products)) AS products
FROM stages LEFT JOIN held USING (stage)
GROUP BY stage
