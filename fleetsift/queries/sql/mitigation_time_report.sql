SELECT
    m.* RENAME (created_ms AS mitigation_ms),
    d.created_ms AS detection_ms,
    (m.created_ms - d.created_ms) / 86400000 AS mitigation_days
FROM clean_incident_report m
JOIN clean_incident_report d ON m.endpoint_id = d.endpoint_id AND m.cve = d.cve
WHERE m.event_type = 'MitigatedVulnerability' AND d.event_type = 'DetectedVulnerability'
