WITH months AS (
    SELECT p.category, month_start, sum(total_amount) AS revenue
    FROM dated_sales JOIN dim_product p USING (product_id) GROUP BY ALL
)
SELECT m.*, m.revenue / sum(m.revenue) OVER (PARTITION BY m.month_start) AS month_share,
       m.revenue / a.revenue AS ratio_to_last_month, m.revenue / y.revenue AS ratio_to_last_year
FROM months m
LEFT JOIN months a ON a.category = m.category AND a.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN months y ON y.category = m.category AND y.month_start + INTERVAL 1 YEAR = m.month_start
