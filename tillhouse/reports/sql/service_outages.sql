WITH checks AS (
    SELECT service_name, probed_at, bool_or(probe_status <> 'OK') AS failed
    FROM service_probes GROUP BY ALL
), recoveries AS (
    SELECT *, min(IF(failed, NULL, probed_at)) OVER (
        PARTITION BY service_name ORDER BY probed_at DESC) AS recovered_at
    FROM checks
)
SELECT service_name, min(probed_at) AS started_at, max(probed_at) AS last_failed_at,
       count(*) AS failed_checks, recovered_at
FROM recoveries WHERE failed GROUP BY service_name, recovered_at
