WITH spenders AS (
    SELECT customer_id, sum(total_amount) AS spend FROM sales GROUP BY customer_id
)
SELECT segment, gender,
       CASE WHEN age < 1 OR age > 120 THEN 'unknown' WHEN age < 25 THEN 'under_25'
            WHEN age < 40 THEN '25_39' WHEN age < 60 THEN '40_59' ELSE '60_plus' END AS age_band,
       count(*) AS customers, sum(spend) AS revenue, quantile_cont(spend, 0.5) AS median_spend,
       quantile_cont(spend, 0.9) AS p90_spend
FROM spenders JOIN dim_customer USING (customer_id) GROUP BY ALL
