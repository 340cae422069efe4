WITH steps AS (
    SELECT txn_id, max(order_status) AS to_status,
           lag(max(order_status)) OVER (PARTITION BY txn_id ORDER BY batch_id) AS from_status
    FROM sales GROUP BY txn_id, batch_id
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT txn_id) AS transaction_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share_of_from
FROM steps WHERE from_status <> to_status GROUP BY from_status, to_status
