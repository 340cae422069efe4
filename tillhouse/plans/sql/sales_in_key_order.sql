SELECT row_number() OVER (ORDER BY txn_id, batch_id, total_amount) AS row_no,
       txn_id, batch_id, total_amount
FROM sales
