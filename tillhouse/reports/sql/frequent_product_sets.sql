WITH RECURSIVE total AS (
    SELECT max(basket) AS all_baskets, greatest(5, max(basket) / 100000) AS threshold FROM basket_items
), held (basket, product_ids) AS (
    SELECT basket, [product_id] FROM basket_items
    UNION ALL
    SELECT basket, list_append(product_ids, product_id)
    FROM held JOIN basket_items USING (basket)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (SELECT threshold FROM total)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT all_baskets FROM total) AS support
FROM held WHERE len(product_ids) > 1 GROUP BY product_ids
