WITH figures AS (
    SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
           count(DISTINCT sale_date) AS frequency,
           round(sum(total_amount::VARCHAR::DECIMAL(38, 14)), 2)::DOUBLE AS monetary
    FROM dated_sales GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM figures
