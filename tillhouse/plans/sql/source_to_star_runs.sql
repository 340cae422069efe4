WITH silver AS (
    SELECT DISTINCT * FROM three_extracts
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price) AND NOT isnan(total_amount) AND total_amount > 0
), c AS (
    SELECT * FROM silver
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY run_no, txn_date, txn_id, customer_name, email, phone, address, city, zipcode,
                 country, age, gender, segment) = 1
), p AS (
    SELECT * FROM silver
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY run_no, txn_date, txn_id, category, brand, product_name) = 1
)
SELECT s.txn_id, s.customer_id, c.customer_name, c.email, c.phone, c.address, c.city, c.zipcode,
       c.country, c.age, c.gender, c.segment, s.txn_date, s.txn_time, s.quantity, s.price,
       s.total_amount, p.category, p.brand, s.feedback, s.shipping_method, s.payment_method,
       s.order_status, s.rating, p.product_name, s.product_id, s.run_no
FROM silver s JOIN c ON c.customer_id = s.customer_id JOIN p ON p.product_id = s.product_id
