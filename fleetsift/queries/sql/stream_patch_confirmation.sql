SELECT
    t.updated_nano, t.endpoint_id, t.product, t.patch_name, i.created_nano AS confirmed_nano, i.cve,
    (i.created_ms - t.updated_ms) / 3600000 AS delay_hours
FROM sync_tasks t
LEFT JOIN sync_incidents i
    ON i.event_type = 'MitigatedVulnerability' AND i.endpoint_id = t.endpoint_id
    AND i.product = t.product AND i.created_ms - t.updated_ms BETWEEN 0 AND 72 * 3600000
WHERE t.action_status = 'Succeeded' AND t.patch_name <> '' AND t.product <> ''
QUALIFY row_number() OVER (PARTITION BY t.updated_nano ORDER BY i.created_nano) = 1
