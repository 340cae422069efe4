SELECT *, (row_number() OVER (
    PARTITION BY table_name ORDER BY committed_at DESC, batch_id DESC))::INT AS recency
FROM commit_lineage QUALIFY recency <= 2
