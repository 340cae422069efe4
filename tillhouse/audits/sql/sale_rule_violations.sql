SELECT * FROM (
    SELECT batch_id, txn_id, total_amount, unnest([
        IF(sale_date IS NULL, 'bad_date', NULL),
        IF(sale_time IS NULL, 'bad_time', NULL),
        IF(quantity <= 0, 'bad_quantity', NULL),
        IF(price <= 0, 'bad_price', NULL),
        IF(isinf(price) OR isinf(total_amount) OR abs(quantity * price - total_amount) > 0.005,
           'amount_mismatch', NULL),
        IF(rating NOT BETWEEN 1 AND 5, 'bad_rating', NULL),
        IF(age NOT BETWEEN 1 AND 120, 'bad_age', NULL)]) AS rule_name
    FROM sales LEFT JOIN real_dates USING (txn_date) LEFT JOIN real_times USING (txn_time)
) WHERE rule_name IS NOT NULL
