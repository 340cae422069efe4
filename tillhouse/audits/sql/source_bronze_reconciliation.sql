WITH matched AS (
    SELECT * EXCLUDE (inserted_at) FROM source_txn INTERSECT ALL SELECT * EXCLUDE (batch_id) FROM bronze_txn
), sides AS (
    SELECT txn_date, 'source' AS side FROM source_txn
    UNION ALL SELECT txn_date, 'bronze' FROM bronze_txn
    UNION ALL SELECT txn_date, 'both' FROM matched
)
SELECT txn_date, count(*) FILTER (side = 'source') AS source_rows,
       count(*) FILTER (side = 'bronze') AS bronze_rows, count(*) FILTER (side = 'both') AS matched_rows,
       source_rows - matched_rows AS source_only_rows, bronze_rows - matched_rows AS bronze_only_rows
FROM sides GROUP BY txn_date
