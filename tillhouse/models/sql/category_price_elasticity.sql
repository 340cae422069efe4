WITH centred AS (
    SELECT product_id, ln(price) - avg(ln(price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM sales WHERE quantity > 0 AND price > 0 AND isfinite(price)
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT price) OVER product > 1
)
SELECT category, count(DISTINCT product_id) AS products, count(*) AS sale_count,
       sum(x * y) / sum(x * x) AS elasticity
FROM centred JOIN dim_product USING (product_id) GROUP BY category
