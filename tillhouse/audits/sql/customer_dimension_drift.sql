WITH described AS (
    SELECT customer_id, customer_name, email, phone, address, city, zipcode, country,
           sales.age::VARCHAR AS age, gender, segment,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY (batch_id, txn_date, txn_id, customer_name, email, phone, address, city,
                         zipcode, country, sales.age, gender, segment) DESC) AS recency
    FROM sales
), seen AS (
    UNPIVOT described ON COLUMNS(* EXCLUDE (customer_id, recency))
    INTO NAME attribute_name VALUE seen_value
), stored AS (
    UNPIVOT (SELECT * EXCLUDE (batch_id) REPLACE (age::VARCHAR AS age) FROM dim_customer)
    ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME attribute_name VALUE stored_value
)
SELECT customer_id, attribute_name, stored_value, arg_min(seen_value, recency) AS latest_value,
       count(*) FILTER (seen_value <> stored_value) AS differing_sales
FROM seen JOIN stored USING (customer_id, attribute_name)
GROUP BY ALL HAVING latest_value <> stored_value
