SELECT ((inserted_at AT TIME ZONE 'UTC')::DATE - sale_date)::INT AS days_late, count(*) AS row_count,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_arrived
FROM source_txn JOIN real_dates USING (txn_date)
GROUP BY days_late
