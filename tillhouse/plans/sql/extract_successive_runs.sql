WITH runs (run_no, run_at) AS (
    VALUES (1, TIMESTAMPTZ '2025-06-01 00:00:00+00'), (2, TIMESTAMPTZ '2025-08-17 00:00:00+00'),
           (3, TIMESTAMPTZ '2025-08-17 00:00:00+00'), (4, TIMESTAMPTZ '2025-10-01 12:00:00+00'),
           (5, TIMESTAMPTZ 'infinity')
), marks AS (
    SELECT run_no, run_at, count(inserted_at) AS rows_seen, max(txn_date) AS watermark_after,
           lag(max(txn_date)) OVER (ORDER BY run_no) AS watermark_before
    FROM runs LEFT JOIN source_txn ON inserted_at < run_at
    GROUP BY run_no, run_at
), landed AS (
    SELECT *, (SELECT count(txn_date) FROM source_txn
               WHERE inserted_at < run_at AND coalesce(txn_date > watermark_before, true)) AS rows_landed
    FROM marks
)
SELECT run_no, watermark_before, watermark_after, rows_landed,
       (rows_seen - sum(rows_landed) OVER (ORDER BY run_no))::BIGINT AS rows_missed
FROM landed
