WITH spenders AS (
    SELECT c.country, customer_id, c.customer_name, c.segment, count(*) AS sale_count,
           round(sum(total_amount::VARCHAR::DECIMAL(38, 14)), 2)::DOUBLE AS revenue
    FROM sales JOIN dim_customer c USING (customer_id) GROUP BY ALL
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id))::INT AS revenue_rank,
       * EXCLUDE (country),
       revenue / nullif(sum(revenue) OVER (PARTITION BY country), 0) AS country_share
FROM spenders QUALIFY revenue_rank <= 20
