WITH won AS (
    SELECT customer_id, month_start, total_amount,
           min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM dated_sales ANTI JOIN prior_customers USING (customer_id)
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(
               cohort_month, (SELECT max(month_start) FROM won), INTERVAL 1 MONTH))::DATE AS month_start
    FROM won GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(sum(total_amount)) OVER (PARTITION BY cohort_month ORDER BY month_start) / cohort_size
           AS cumulative_revenue_per_customer
FROM grid LEFT JOIN won USING (cohort_month, month_start)
GROUP BY cohort_month, month_start, cohort_size
