WITH known AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (batch_id))) AS content
    FROM bronze_txn WHERE batch_id IN (SELECT batch_id FROM bronze_commits)
)
SELECT * EXCLUDE (content),
       CASE WHEN batch_id > min(batch_id) OVER (PARTITION BY content) THEN 'replayed'
            WHEN txn_id IS NOT NULL AND batch_id > min(batch_id) OVER (PARTITION BY txn_id)
                THEN 'revised'
            ELSE 'new' END AS change_kind
FROM known
QUALIFY batch_id > ALL (SELECT batch_id FROM bronze_commits
                        WHERE committed_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
    AND batch_id <= (SELECT max(batch_id) FROM bronze_commits
                     WHERE committed_at <= TIMESTAMPTZ '2025-05-01 00:00:00+00')
