WITH filled AS (
    SELECT b.* REPLACE (
               coalesce(b.customer_name, c.customer_name) AS customer_name,
               coalesce(b.email, c.email) AS email, coalesce(b.phone, c.phone) AS phone,
               coalesce(b.address, c.address) AS address, coalesce(b.city, c.city) AS city,
               coalesce(b.zipcode, c.zipcode) AS zipcode, coalesce(b.country, c.country) AS country,
               coalesce(b.age, c.age) AS age, coalesce(b.gender, c.gender) AS gender,
               coalesce(b.segment, c.segment) AS segment, coalesce(b.category, p.category) AS category,
               coalesce(b.brand, p.brand) AS brand,
               coalesce(b.product_name, p.product_name) AS product_name),
           array_to_string(list_filter(
               json_keys(to_json(b)), lambda name: json_type(to_json(b), name) = 'NULL'), ',')
               AS filled_columns
    FROM (SELECT * FROM bronze_txn EXCEPT SELECT * FROM complete_rows) b
    LEFT JOIN dim_customer c USING (customer_id) LEFT JOIN dim_product p USING (product_id)
)
SELECT * FROM filled
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price) AND NOT isnan(total_amount) AND total_amount > 0
