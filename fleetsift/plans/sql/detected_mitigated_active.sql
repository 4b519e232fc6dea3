SELECT
    endpoint_id, endpoint_hash, endpoint_name, cve, nullif(severity, 'Error') AS severity,
    product AS product_name, event_type, patch_id, created_at, updated_at
FROM {incidents}
UNION ALL
SELECT
    endpoint_id, endpoint_hash, endpoint_name, cve, severity,
    product_name, 'DetectedActive', patch_id, created_at, updated_at
FROM {active_vulnerabilities}
