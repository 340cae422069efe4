SELECT shipping_method, payment_method, count(*) AS sale_count, sum(total_amount) AS revenue,
       avg((order_status = 'delivered')::INT) AS delivered_rate,
       avg((order_status = 'cancelled')::INT) AS cancelled_rate,
       avg((order_status = 'returned')::INT) AS returned_rate, median(total_amount) AS median_amount
FROM sales GROUP BY CUBE (shipping_method, payment_method) HAVING count(*) > 0
