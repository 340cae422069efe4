SELECT table_name, batch_id, parent_batch_id, committed_at FROM commit_lineage
