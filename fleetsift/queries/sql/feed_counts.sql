WITH offered AS (
    SELECT 'incidents' AS log_name, created_nano AS nano, endpoint_id IS NULL AS invalid
    FROM incident_events WHERE event_type IN ('DetectedVulnerability', 'MitigatedVulnerability')
    UNION ALL
    SELECT 'asset_events', created_nano, false
    FROM incident_events WHERE event_type IN
        ('NewEndpoint', 'EndpointRemoved', 'NewPublisherProduct', 'NewPublisherOperatingSystem')
    UNION ALL
    SELECT 'impersonation', created_nano,
        (endpoint_id || process.victim_product || process.parent_name || process.name
            || process.user_name) IS NULL
    FROM incident_events WHERE event_type = 'ImpersonationAttempt'
    UNION ALL
    SELECT 'tasks', updated_nano, task_id IS NULL OR endpoint_id IS NULL FROM task_events
)
SELECT
    log_name, count(nano) AS row_count, count(*) FILTER (invalid) AS invalid_rows,
    strftime(epoch_ms(min(nano) // 1000000), '%Y-%m-%d %H:%M:%S.%g') AS first_event,
    strftime(epoch_ms(max(nano) // 1000000), '%Y-%m-%d %H:%M:%S.%g') AS last_event
FROM (VALUES ('incidents'), ('asset_events'), ('impersonation'), ('tasks')) l(log_name)
LEFT JOIN offered USING (log_name)
GROUP BY log_name
