SELECT CASE WHEN committed_at IS NULL THEN 'uncommitted'
            WHEN batch_id IN (SELECT batch_id FROM pending_commits) THEN 'pending'
            ELSE 'consumed' END AS batch_state,
       count(*) AS batches, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       coalesce(sum(batch_rows), 0)::BIGINT AS row_count, min(committed_at) AS oldest_commit_at
FROM batch_sizes FULL JOIN bronze_commits USING (batch_id)
GROUP BY batch_state
