SELECT table_name,
       (row_number() OVER (
           PARTITION BY table_name ORDER BY committed_at DESC, batch_id DESC))::INT AS recency,
       batch_id, committed_at
FROM load_history QUALIFY recency <= 2
