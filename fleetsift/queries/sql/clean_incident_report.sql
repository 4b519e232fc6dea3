SELECT
    endpoint_id, endpoint_name, cve, severity, event_type, publisher, product, threat_level_id,
    exploitability, base_score, patch_id, summary, created_ms, updated_ms
FROM incident_deliveries
WHERE endpoint_id IN (SELECT endpoint_id FROM listed_endpoints)
QUALIFY row_number() OVER (
    PARTITION BY endpoint_id, endpoint_name, cve, event_type, publisher, product,
        created_ms, updated_ms
    ORDER BY seq) = 1
