WITH paused AS (
    SELECT *,
        created_ms - lag(created_ms) OVER (PARTITION BY endpoint_id ORDER BY created_ms) AS gap
    FROM sync_impersonation_events
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > 1800000) OVER (PARTITION BY endpoint_id ORDER BY created_ms) AS burst
    FROM paused
)
SELECT
    endpoint_id, first(created_at ORDER BY created_ms) AS started_at,
    last(created_at ORDER BY created_ms) AS ended_at, count(*) AS attempts,
    count(DISTINCT lower(source_process)) AS processes
FROM numbered
GROUP BY endpoint_id, burst
