WITH latest AS (
    SELECT customer_id, customer_name, email, phone, address, city, zipcode, country, age, gender,
           segment, sale_date AS as_of_date
    FROM dated_sales
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY (txn_date, txn_id, customer_name, email, phone, address, city, zipcode, country,
                  age, gender, segment) DESC) = 1
), unchanged AS (
    SELECT * EXCLUDE (as_of_date) FROM latest INTERSECT SELECT * FROM prior_customers
)
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM unchanged) THEN 'unchanged'
               WHEN customer_id IN (SELECT customer_id FROM prior_customers) THEN 'updated'
               ELSE 'inserted' END AS change_kind
FROM latest
UNION ALL
SELECT *, NULL, 'unchanged' FROM prior_customers ANTI JOIN latest USING (customer_id)
