SELECT feed, asset_key, count(*) AS orphan_rows, min(run_at) AS first_run_at,
    max(run_at) AS last_run_at
FROM (
    SELECT 'scanner' AS feed, asset_uuid AS asset_key, run_at
    FROM scanner_findings f
    ANTI JOIN upsert_scanner_assets a ON a.asset_uuid = f.asset_uuid AND a.created_at <= f.run_at
    UNION ALL
    SELECT 'agent', endpoint_id::VARCHAR, run_at
    FROM incident_deliveries ANTI JOIN sync_endpoints USING (endpoint_id)
)
GROUP BY ALL
