-- The layers and the star that the statements of the jobs share, derived from a dataset's tables.
WITH complete_rows AS (
    SELECT * FROM bronze_txn
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price) AND NOT isnan(total_amount)
), sales AS (
    SELECT DISTINCT * FROM complete_rows WHERE total_amount > 0
), real_dates AS (
    SELECT txn_date, try_cast(txn_date AS DATE) AS sale_date
    FROM (SELECT txn_date FROM bronze_txn UNION SELECT txn_date FROM source_txn)
    WHERE regexp_full_match(txn_date, '\d{4}-\d{2}-\d{2}') AND sale_date >= DATE '0001-01-01'
), real_times AS (
    SELECT txn_time, try_cast(txn_time AS TIME) AS sale_time
    FROM (SELECT txn_time FROM bronze_txn UNION SELECT txn_time FROM source_txn)
    WHERE regexp_full_match(txn_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
), dated_sales AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS month_start
    FROM sales JOIN real_dates USING (txn_date)
), sale_calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM dated_sales
), first_customers AS (
    SELECT customer_id, customer_name, email, phone, address, city, zipcode, country, age, gender,
           segment, batch_id
    FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY batch_id, txn_date, txn_id, customer_name, email, phone, address, city, zipcode,
                 country, age, gender, segment) = 1
), first_products AS (
    SELECT product_id, category, brand, product_name, batch_id
    FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY batch_id, txn_date, txn_id, category, brand, product_name) = 1
), dim_customer AS (
    SELECT *, NULL::BIGINT AS batch_id FROM prior_customers
    UNION ALL SELECT * FROM first_customers ANTI JOIN prior_customers USING (customer_id)
), dim_product AS (
    SELECT *, NULL::BIGINT AS batch_id FROM prior_products
    UNION ALL SELECT * FROM first_products ANTI JOIN prior_products USING (product_id)
), basket_items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, txn_date, txn_time) AS basket, product_id
    FROM sales
), product_pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared_baskets
    FROM basket_items a JOIN basket_items b ON a.basket = b.basket AND a.product_id <> b.product_id
    GROUP BY ALL
), bronze_commits AS (
    SELECT batch_id, committed_at FROM load_history WHERE table_name = 'bronze'
), pending_commits AS (
    SELECT batch_id FROM bronze_commits
    WHERE batch_id > ALL (SELECT batch_id FROM load_history WHERE table_name = 'silver')
), batch_sizes AS (
    SELECT batch_id, count(*) AS batch_rows FROM bronze_txn GROUP BY batch_id
), commit_lineage AS (
    SELECT table_name, batch_id, lag(batch_id) OVER lineage AS parent_batch_id, committed_at,
           coalesce(batch_rows, 0) AS input_rows,
           (sum(coalesce(batch_rows, 0)) OVER lineage)::BIGINT AS input_rows_to_date
    FROM load_history LEFT JOIN batch_sizes USING (batch_id)
    WINDOW lineage AS (PARTITION BY table_name ORDER BY batch_id)
), conformed_rows AS (
    SELECT * REPLACE (try_cast(trunc(age) AS BIGINT) AS age,
                      try_cast(trunc(quantity) AS BIGINT) AS quantity,
                      try_cast(trunc(rating) AS BIGINT) AS rating),
           CASE WHEN l.age >= 2 ** 63 OR l.age < -(2 ** 63) THEN 'age'
                WHEN l.quantity >= 2 ** 63 OR l.quantity < -(2 ** 63) THEN 'quantity'
                WHEN l.rating >= 2 ** 63 OR l.rating < -(2 ** 63) THEN 'rating' END AS misfit_column
    FROM landed_txn l
), new_files AS (
    SELECT * FROM raw_objects ANTI JOIN file_ledger USING (file_path)
    WHERE NOT ends_with(file_path, '/')
), loadable_files AS (
    SELECT file_path,
           (SELECT coalesce(max(batch_id), 0) FROM file_ledger)
               + row_number() OVER (ORDER BY file_path) AS batch_id
    FROM conformed_rows SEMI JOIN new_files USING (file_path)
    GROUP BY file_path HAVING count(misfit_column) = 0
), valid_source_rows AS (
    SELECT * FROM source_txn
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price) AND NOT isnan(total_amount) AND total_amount > 0
), timed_source_rows AS (
    SELECT v.*, (sale_date + sale_time) AT TIME ZONE 'UTC' AS sold_at
    FROM valid_source_rows v JOIN real_dates USING (txn_date) JOIN real_times USING (txn_time)
), timed_source_sales AS (
    SELECT DISTINCT * EXCLUDE (inserted_at) FROM timed_source_rows
), three_extracts AS (
    -- A row is extracted by the first run that sees it, unless an earlier run saw its date or a later one.
    WITH seen AS (
        SELECT * EXCLUDE (inserted_at),
               CASE WHEN inserted_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1
                    WHEN inserted_at < TIMESTAMPTZ '2025-08-17 00:00:00+00' THEN 2 ELSE 3 END AS run_no
        FROM source_txn WHERE txn_date IS NOT NULL
    ), marks AS (
        SELECT run_no, max(txn_date) AS watermark FROM seen GROUP BY run_no
    )
    SELECT * FROM seen ANTI JOIN marks ON marks.run_no < seen.run_no AND watermark >= txn_date
)
