WITH booked AS (
    SELECT *, (month_start + INTERVAL 1 MONTH + INTERVAL 7 DAY) AT TIME ZONE 'UTC' AS closes_at,
           order_status NOT IN ('cancelled', 'returned') AS is_net,
           row_number() OVER (PARTITION BY txn_id ORDER BY batch_id DESC, txn_date DESC,
                              order_status DESC, total_amount DESC) AS place
    FROM dated_sales JOIN bronze_commits USING (batch_id)
), judged AS (
    SELECT *, is_net AND place = (SELECT min(place) FROM booked known WHERE known.txn_id = b.txn_id
                                  AND known.committed_at <= b.closes_at) AS net_at_close
    FROM booked b
)
SELECT month_start, sum(total_amount) AS booked_revenue,
       sum(IF(place > 1, total_amount, 0)) AS superseded_revenue,
       sum(IF(place = 1 AND order_status = 'cancelled', total_amount, 0)) AS cancelled_revenue,
       sum(IF(place = 1 AND order_status = 'returned', total_amount, 0)) AS returned_revenue,
       sum(IF(place = 1 AND is_net, total_amount, 0)) AS net_revenue,
       count(*) FILTER (place = 1 AND is_net) AS net_sales,
       count(*) FILTER (net_at_close) AS net_sales_at_close,
       sum(IF(net_at_close, total_amount, 0)) AS net_revenue_at_close,
       (SELECT max(committed_at) FROM bronze_commits) > closes_at AS is_closed
FROM judged GROUP BY month_start, closes_at
