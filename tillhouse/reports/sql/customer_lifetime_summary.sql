WITH totals AS (
    SELECT customer_id, count(txn_id) AS sale_count, count(DISTINCT sale_date) AS buying_days,
           count(DISTINCT product_id) AS products, coalesce(sum(total_amount), 0) AS revenue,
           min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM dated_sales FULL JOIN prior_customers USING (customer_id) GROUP BY customer_id
), gaps AS (
    SELECT customer_id,
           sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM dated_sales GROUP BY customer_id, sale_date
), rhythms AS (
    SELECT customer_id, median(gap) AS median_gap_days FROM gaps GROUP BY customer_id
), favourites AS (
    SELECT customer_id, product_id AS favourite_product_id FROM dated_sales
    GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) = 1
)
SELECT * FROM totals LEFT JOIN rhythms USING (customer_id) LEFT JOIN favourites USING (customer_id)
