WITH probes AS (
    SELECT DISTINCT *, IF(latency_ms >= 0 AND NOT isnan(latency_ms), latency_ms, NULL) AS latency
    FROM service_probes
)
SELECT service_name, date_trunc('month', probed_at AT TIME ZONE 'UTC')::DATE AS month_start,
       count(*) AS probes, count(*) FILTER (probe_status <> 'OK') AS failed_probes,
       count(*) - count(latency) AS unanswered_probes, avg((probe_status = 'OK')::INT) AS availability,
       avg(latency) AS mean_latency_ms, quantile_disc(latency, 0.95) AS p95_latency_ms
FROM probes GROUP BY ALL
