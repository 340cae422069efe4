WITH products AS (
    SELECT product_id,
           round(coalesce(sum(total_amount::VARCHAR::DECIMAL(38, 14)), 0) * 100)::DOUBLE AS cents,
           count(txn_id) AS sale_count
    FROM dim_product LEFT JOIN sales USING (product_id) GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY cents DESC, product_id) AS revenue_rank,
           coalesce(sum(cents) OVER (
               ORDER BY cents DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above,
           sum(cents) OVER () AS total
    FROM products
)
SELECT product_id, cents / 100 AS revenue, revenue_rank,
       (above + cents) / nullif(total, 0) AS cumulative_share,
       CASE WHEN sale_count = 0 THEN 'unsold' WHEN 5 * above < 4 * total THEN 'A'
            WHEN 20 * above < 19 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
