-- Every valid detection and mitigation, repeats included.
SELECT
    seq, run_at, created_nano, endpoint_id, endpoint_hash, endpoint_name, event_type,
    coalesce(vulnerability.cve, 'Error') AS cve,
    coalesce(vulnerability.severity, 'Error') AS severity,
    affected_publisher AS publisher,
    affected_product AS product,
    coalesce(vulnerability.threat_level_id, 0) AS threat_level_id,
    vulnerability.exploitability, vulnerability.base_score,
    coalesce(patch_id, 0) AS patch_id,
    translate(vulnerability.summary, ',;' || chr(13) || chr(10), '||') AS summary,
    created_ms, updated_ms, created_at, updated_at,
    if(event_type = 'MitigatedVulnerability', coalesce(detected_ms, 0), 0) AS detected_ms
FROM timed_events
WHERE event_type IN ('DetectedVulnerability', 'MitigatedVulnerability') AND endpoint_id IS NOT NULL
