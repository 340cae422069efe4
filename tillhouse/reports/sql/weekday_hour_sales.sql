WITH timed AS (
    SELECT *, isodow(sale_date) AS weekday_no, hour(sale_time) AS hour_no
    FROM dated_sales JOIN real_times USING (txn_time)
)
SELECT weekday_no::INT AS weekday_no, hour_no::INT AS hour_no, count(txn_id) AS sale_count,
       count(DISTINCT (customer_id, txn_date, txn_time)) FILTER (txn_id IS NOT NULL) AS checkouts,
       coalesce(sum(total_amount), 0) AS revenue, sum(total_amount) / checkouts AS mean_checkout_value
FROM range(1, 8) weekdays (weekday_no) CROSS JOIN range(24) hours (hour_no)
LEFT JOIN timed USING (weekday_no, hour_no)
GROUP BY weekday_no, hour_no
