WITH verdicts(source, run_at, seq, place, reason) AS (
    SELECT 'incidents', run_at, seq, 0, if(endpoint_id IS NULL, 'missing endpoint_id', NULL)
    FROM incident_events WHERE event_type IN ('DetectedVulnerability', 'MitigatedVulnerability')
    UNION
    SELECT 'impersonation', run_at, seq, 0, 'missing ' || CASE
        WHEN endpoint_id IS NULL THEN 'endpoint_id'
        WHEN process.victim_product IS NULL THEN 'process.victim_product'
        WHEN process.parent_name IS NULL THEN 'process.parent_name'
        WHEN process.name IS NULL THEN 'process.name'
        WHEN process.user_name IS NULL THEN 'process.user_name' END
    FROM incident_events WHERE event_type = 'ImpersonationAttempt'
    UNION
    SELECT 'tasks', run_at, seq, 0, 'missing ' || CASE
        WHEN task_id IS NULL THEN 'task_id' WHEN endpoint_id IS NULL THEN 'endpoint_id' END
    FROM task_events
    UNION
    SELECT 'vulnerability_pages', run_at, seq, 0, 'failed fetch'
    FROM vulnerability_pages WHERE total_count IS NULL
    UNION
    SELECT 'vulnerability_pages', run_at, seq, place, 'missing record.vulnerability.' || CASE
        WHEN r.vulnerability.id IS NULL THEN 'id' WHEN r.vulnerability.cve IS NULL THEN 'cve' END
    FROM vulnerability_pages, unnest(records) WITH ORDINALITY u(r, place)
    WHERE total_count IS NOT NULL
    UNION
    SELECT 'patch_pages', run_at, seq, 0, 'failed fetch' FROM patch_pages WHERE total_count IS NULL
    UNION
    SELECT 'patch_pages', run_at, seq, place, 'missing record.id'
    FROM patch_pages, unnest(patch_buckets) WITH ORDINALITY u(b, place)
    WHERE total_count IS NOT NULL AND b.id IS NULL
    UNION
    SELECT 'scanner_assets', run_at, seq, 0, CASE
        WHEN asset_uuid IS NULL THEN 'missing asset_uuid'
        WHEN seen_at IS NULL THEN 'unreadable last_seen' END
    FROM timed_scanner_assets
    UNION
    SELECT 'scanner_findings', run_at, seq, 0, CASE
        WHEN plugin_id IS NULL THEN 'missing plugin_id'
        WHEN created_at IS NULL OR created_at > run_at THEN 'unknown asset' END
    FROM scanner_findings LEFT JOIN upsert_scanner_assets USING (asset_uuid)
)
SELECT source, reason, count(*) AS records, min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM verdicts
WHERE reason IS NOT NULL
GROUP BY ALL
