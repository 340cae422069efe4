WITH counted AS (
    SELECT batch_id::BIGINT AS batch_id, column_name, count(*) AS batch_rows,
           count(*) FILTER (cell IS NULL OR (column_type = 'DOUBLE' AND cell LIKE '%nan')) AS missing
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_txn)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_id))))
    JOIN (DESCRIBE bronze_txn) USING (column_name)
    GROUP BY ALL
), pooled AS (
    SELECT *, sum(missing) OVER earlier AS pool_missing, sum(batch_rows) OVER earlier AS pool_rows
    FROM counted
    WINDOW earlier AS (PARTITION BY column_name ORDER BY batch_id ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT batch_id, column_name, batch_rows, missing / batch_rows AS missing_rate,
       pool_missing / pool_rows AS baseline_rate,
       coalesce(batch_rows >= 30
                AND 10 * missing * pool_rows > (10 * pool_missing + pool_rows) * batch_rows,
                false) AS is_alert
FROM pooled
