SELECT DISTINCT * EXCLUDE (batch_id) FROM sales
