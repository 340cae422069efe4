WITH placed AS (
    SELECT customer_id, total_amount,
           first_value(segment) OVER (
               PARTITION BY customer_id, sale_date
               ORDER BY (txn_id, address, city, zipcode, country, segment) DESC) AS segment_at_sale
    FROM dated_sales
)
SELECT segment AS stored_segment, segment_at_sale, count(*) AS sale_count,
       sum(total_amount) AS revenue
FROM placed JOIN dim_customer USING (customer_id) GROUP BY ALL
