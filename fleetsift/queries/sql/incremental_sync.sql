WITH deliveries AS (
    SELECT 'incidents' AS log_name, created_nano AS event_key, endpoint_id, run_at, seq
    FROM incident_deliveries
    UNION ALL
    SELECT 'tasks', updated_nano, endpoint_id, run_at, seq FROM task_deliveries
), earlier AS (
    SELECT log_name, event_key FROM deliveries WHERE run_at <= TIMESTAMP '2024-01-24'
), positions AS (
    SELECT log_name, max(event_key) AS newest FROM earlier GROUP BY log_name
)
SELECT
    log_name, event_key, endpoint_id,
    coalesce(newest, epoch_ns(TIMESTAMP '2022-01-01')) AS cursor_nano,
    event_key < cursor_nano AS is_late
FROM deliveries
ANTI JOIN earlier USING (log_name, event_key)
LEFT JOIN positions USING (log_name)
QUALIFY row_number() OVER (PARTITION BY log_name, event_key ORDER BY seq) = 1
