WITH paused AS (
    SELECT *, epoch(sold_at) - lag(epoch(sold_at)) OVER (PARTITION BY customer_id ORDER BY sold_at) AS pause
    FROM timed_source_sales
), numbered AS (
    SELECT *, count(*) FILTER (pause > 604800) OVER (PARTITION BY customer_id ORDER BY sold_at) AS spell
    FROM paused
)
SELECT customer_id, min(sold_at) AS first_sale_at, max(sold_at) AS last_sale_at,
       count(*) AS sale_count, sum(total_amount) AS revenue
FROM numbered GROUP BY customer_id, spell
