SELECT DISTINCT customer_id, product_id, total_amount, a.txn_id AS low_txn_id, b.txn_id AS high_txn_id,
       abs(epoch(a.sold_at) - epoch(b.sold_at))::INT AS seconds_apart
FROM timed_source_sales a JOIN timed_source_sales b USING (customer_id, product_id, total_amount)
WHERE a.txn_id < b.txn_id AND abs(epoch(a.sold_at) - epoch(b.sold_at)) <= 60
