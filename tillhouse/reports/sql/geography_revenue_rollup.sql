WITH levels AS (
    SELECT CASE grouping(c.country, c.city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END
               AS geo_level,
           c.country, c.city, count(*) AS sale_count, count(DISTINCT customer_id) AS customers,
           sum(total_amount) AS revenue
    FROM sales JOIN dim_customer c USING (customer_id)
    GROUP BY ROLLUP (c.country, c.city) HAVING count(*) > 0
)
SELECT l.*, l.revenue / parent.revenue AS share_of_parent
FROM levels l LEFT JOIN levels parent
  ON (l.geo_level = 'city' AND parent.geo_level = 'country' AND parent.country = l.country)
  OR (l.geo_level = 'country' AND parent.geo_level = 'total')
