WITH cells AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text,
           CASE WHEN column_type <> 'DOUBLE' THEN cell WHEN cell = '-0.0' THEN '0.0'
                WHEN cell NOT LIKE '%nan' THEN cell END AS value
    FROM (SELECT COLUMNS(* EXCLUDE (batch_id))::VARCHAR FROM bronze_txn)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE bronze_txn) USING (column_name)
), counted AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, NULL, 0 FROM (DESCRIBE bronze_txn) WHERE column_name <> 'batch_id'
)
SELECT column_name, sum(IF(value IS NULL, n, 0))::BIGINT AS missing_rows,
       sum(IF(trim(value, ' ') = '', n, 0))::BIGINT AS blank_rows, count(value) AS distinct_values,
       max(IF(value IS NULL, 0, n)) AS top_value_rows,
       max(IF(is_text, length(value), NULL))::INT AS max_length,
       min(IF(is_text, NULL, value)::DOUBLE) AS min_number,
       max(IF(is_text, NULL, value)::DOUBLE) AS max_number
FROM counted GROUP BY column_name
