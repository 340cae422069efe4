WITH RECURSIVE nodes AS (
    SELECT product_id, count(partner_id) AS partners, sum(shared_baskets) AS strength,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT product_id FROM sales) LEFT JOIN product_pairs USING (product_id)
    GROUP BY product_id
), links AS (
    SELECT product_id, partner_id, shared_baskets / strength AS share, false AS spreads
    FROM product_pairs JOIN nodes USING (product_id)
    UNION ALL SELECT product_id, product_id, 0, partners = 0 FROM nodes
), scores (product_id, n, iteration, score) AS (
    SELECT product_id, n, 0, 1 / n FROM nodes
    UNION ALL
    SELECT partner_id, n, iteration + 1,
           0.15 / n + 0.85 * (sum(score * share) + sum(sum(IF(spreads, score, 0))) OVER () / n)
    FROM scores JOIN links USING (product_id)
    WHERE iteration < 20 GROUP BY partner_id, n, iteration
)
SELECT product_id, partners, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 20
