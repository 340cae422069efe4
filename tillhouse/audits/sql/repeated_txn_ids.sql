SELECT txn_id, count(*) AS sale_count,
       count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (batch_id)))) AS versions,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       sum(total_amount) AS booked_revenue,
       CASE WHEN versions = 1 THEN 'replay'
            WHEN count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (batch_id, order_status)))) = 1
                THEN 'status_change'
            ELSE 'conflict' END AS repeat_kind
FROM sales GROUP BY txn_id HAVING count(*) > 1
