WITH rated AS (
    SELECT p.category, p.brand, rating, feedback,
           avg(rating) OVER (PARTITION BY p.category) AS category_mean,
           count(*) OVER (PARTITION BY p.category, p.brand, feedback) AS feedback_count
    FROM sales JOIN dim_product p USING (product_id) WHERE rating BETWEEN 1 AND 5
)
SELECT category, brand, count(*) AS rated_sales, avg(rating) AS mean_rating,
       avg((rating <= 2)::INT) AS low_share, avg((rating = 5)::INT) AS top_share,
       max(category_mean) AS category_mean_rating,
       first(feedback ORDER BY feedback_count DESC, feedback) FILTER (feedback <> '') AS common_feedback
FROM rated GROUP BY ALL
