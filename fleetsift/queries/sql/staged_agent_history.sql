-- What staging the agent's feed gives at each reconciliation time.
WITH hosts AS (
    SELECT * FROM reconciliation_times JOIN agent_endpoints ON run_at <= cutoff
    QUALIFY run_at = max(run_at) OVER (PARTITION BY cutoff)
        AND row_number() OVER (PARTITION BY cutoff, run_at, endpoint_id ORDER BY seq) = 1
), incidents AS (
    SELECT * FROM reconciliation_times JOIN incident_events ON run_at <= cutoff
    WHERE event_type IN ('DetectedVulnerability', 'MitigatedVulnerability')
        AND endpoint_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cutoff, created_nano ORDER BY seq) = 1
)
SELECT
    cutoff, created_nano::VARCHAR AS incident_id, endpoint_id::VARCHAR AS asset_id,
    hosts.endpoint_name AS hostname, 'All Assets' AS group_name, os_name, agent_version,
    vulnerability.cve, vulnerability.severity, event_type AS status
FROM incidents JOIN hosts USING (cutoff, endpoint_id)
