SELECT c.country, p.category, count(*) AS sale_count, count(DISTINCT customer_id) AS customers,
       sum(total_amount) AS revenue
FROM sales JOIN dim_customer c USING (customer_id) JOIN dim_product p USING (product_id)
GROUP BY ALL
