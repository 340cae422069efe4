WITH active AS (
    SELECT customer_id, month_start, min(month_start) OVER (PARTITION BY customer_id) AS first_month
    FROM dated_sales GROUP BY customer_id, month_start
), carried AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM active
), months AS (
    SELECT DISTINCT date_trunc('month', sale_date)::DATE AS month_start FROM sale_calendar
)
SELECT month_start, count(first_month) AS active_customers,
       count(*) FILTER (first_month = month_start) AS first_time_customers,
       count(first_month) FILTER (was_active) AS retained_customers,
       active_customers - first_time_customers - retained_customers AS returning_customers,
       count(was_active) FILTER (first_month IS NULL) AS lapsed_customers
FROM months
LEFT JOIN (SELECT * FROM active FULL JOIN carried USING (customer_id, month_start)) USING (month_start)
GROUP BY month_start
