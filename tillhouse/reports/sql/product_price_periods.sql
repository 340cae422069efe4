WITH days AS (
    SELECT product_id, sale_date, price FROM dated_sales WHERE price > 0
    GROUP BY product_id, sale_date, price
    QUALIFY row_number() OVER (PARTITION BY product_id, sale_date ORDER BY count(*) DESC, price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sale_date)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY sale_date) AS run
    FROM days
)
SELECT product_id, min(sale_date) AS first_date, max(sale_date) AS last_date, price,
       count(*) AS selling_days,
       lag(price) OVER (PARTITION BY product_id ORDER BY min(sale_date)) AS previous_price
FROM runs GROUP BY product_id, price, run
