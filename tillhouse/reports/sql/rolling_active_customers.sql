SELECT c.sale_date, count(DISTINCT customer_id) FILTER (s.sale_date = c.sale_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (s.sale_date > c.sale_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM sale_calendar c LEFT JOIN dated_sales s ON s.sale_date BETWEEN c.sale_date - 29 AND c.sale_date
GROUP BY c.sale_date
