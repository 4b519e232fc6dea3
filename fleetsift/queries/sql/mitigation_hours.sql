SELECT
    created_nano, endpoint_id, endpoint_hash, cve, severity, event_type, threat_level_id,
    exploitability, base_score, patch_id, summary, created_ms AS mitigated_ms, detected_ms,
    (created_ms - detected_ms) / 3600000 AS mitigation_hours
FROM sync_incidents
WHERE event_type = 'MitigatedVulnerability' AND detected_ms > 0
