SELECT min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(*) AS batches,
       coalesce(sum(batch_rows), 0)::BIGINT AS row_count
FROM pending_commits LEFT JOIN batch_sizes USING (batch_id)
