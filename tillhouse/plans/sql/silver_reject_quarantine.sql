WITH rejected AS MATERIALIZED (
    SELECT *, row_number() OVER () AS reject_no
    FROM (SELECT * FROM bronze_txn EXCEPT ALL SELECT * FROM sales)
), layout AS (
    SELECT column_name, column_type, row_number() OVER () AS ordinal FROM (DESCRIBE bronze_txn)
), gaps AS (
    SELECT reject_no::BIGINT AS reject_no, string_agg(column_name, ',' ORDER BY ordinal) AS names
    FROM (SELECT COLUMNS(*)::VARCHAR FROM rejected)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (reject_no))))
    JOIN layout USING (column_name)
    WHERE cell IS NULL OR (column_type = 'DOUBLE' AND cell LIKE '%nan')
    GROUP BY 1
)
SELECT * EXCLUDE (reject_no, names),
       CASE WHEN names IS NOT NULL THEN 'missing_value'
            WHEN total_amount <= 0 THEN 'non_positive_total' ELSE 'duplicate' END AS reject_reason,
       coalesce(names, '') AS missing_columns
FROM rejected LEFT JOIN gaps USING (reject_no)
