WITH complete AS (
    SELECT batch_id, count(*) AS complete_count, count(*) FILTER (total_amount > 0) AS positive_count
    FROM complete_rows GROUP BY batch_id
), kept AS (
    SELECT batch_id, count(*) AS kept_count, sum(total_amount) AS kept_amount FROM sales GROUP BY batch_id
), lost AS (
    SELECT batch_id, sum(total_amount) AS lost_amount
    FROM (SELECT * FROM bronze_txn EXCEPT SELECT * FROM complete_rows)
    WHERE total_amount > 0 AND NOT isnan(total_amount) GROUP BY batch_id
)
SELECT batch_id, batch_rows AS bronze_rows,
       batch_rows - coalesce(complete_count, 0) AS missing_value_rows,
       coalesce(complete_count - positive_count, 0) AS non_positive_rows,
       coalesce(positive_count - kept_count, 0) AS duplicate_rows,
       coalesce(kept_count, 0) AS silver_rows, coalesce(kept_amount, 0) AS silver_revenue,
       coalesce(lost_amount, 0) AS lost_revenue
FROM batch_sizes
LEFT JOIN complete USING (batch_id) LEFT JOIN kept USING (batch_id) LEFT JOIN lost USING (batch_id)
