WITH days AS (
    SELECT customer_id, sale_date, struct_pack(address, city, zipcode, country, segment) AS state
    FROM dated_sales
    QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY txn_id DESC, state DESC) = 1
), starts AS (
    SELECT * FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY sale_date)
)
SELECT customer_id, (row_number() OVER by_date)::INT AS version_no, state.*, sale_date AS valid_from,
       lead(sale_date) OVER by_date AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW by_date AS (PARTITION BY customer_id ORDER BY sale_date)
