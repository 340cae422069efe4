WITH quarters AS (
    SELECT p.category, date_trunc('quarter', sale_date)::DATE AS quarter_start, product_id,
           p.product_name, p.brand, sum(quantity)::BIGINT AS units,
           round(sum(total_amount::VARCHAR::DECIMAL(38, 14)), 2)::DOUBLE AS revenue
    FROM dated_sales JOIN dim_product p USING (product_id) GROUP BY ALL
)
SELECT category, quarter_start,
       (row_number() OVER (
           PARTITION BY category, quarter_start ORDER BY revenue DESC, product_id))::INT AS revenue_rank,
       product_id, product_name, brand, units, revenue
FROM quarters QUALIFY revenue_rank <= 10
