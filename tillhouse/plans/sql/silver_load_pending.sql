SELECT * FROM sales SEMI JOIN pending_commits USING (batch_id)
