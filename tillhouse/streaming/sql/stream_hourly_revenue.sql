SELECT date_trunc('hour', sold_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       coalesce(p.category, 'unlisted') AS category, count(*) AS row_count,
       sum(total_amount) AS revenue,
       count(*) FILTER (inserted_at > sold_at + INTERVAL 1 HOUR) AS late_rows
FROM timed_source_rows LEFT JOIN prior_products p USING (product_id) GROUP BY ALL
