WITH held AS (
    SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY product_id
)
SELECT pairs.product_id,
       (row_number() OVER (
           PARTITION BY pairs.product_id ORDER BY shared_baskets DESC, partner_id))::INT AS partner_rank,
       partner_id, shared_baskets, shared_baskets / own.baskets AS confidence,
       confidence / (other.baskets / (SELECT max(basket) FROM basket_items)) AS lift
FROM product_pairs pairs
JOIN held own ON own.product_id = pairs.product_id JOIN held other ON other.product_id = partner_id
WHERE shared_baskets >= 3
QUALIFY partner_rank <= 5
