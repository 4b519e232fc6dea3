-- What staging the scanner's feed gives at each of its polls.
WITH assets AS (
    SELECT * FROM recent_scanner_assets
    QUALIFY row_number() OVER (PARTITION BY run_at, asset_uuid ORDER BY seq) = 1
)
SELECT
    run_at, asset_uuid, hostname[1] AS hostname, fqdn[1] AS fqdn,
    operating_system[1] AS operating_system, seen_at AS last_seen, plugin_id::VARCHAR AS plugin_id,
    coalesce(cve, 'N/A') AS cve, severity_default_id::VARCHAR AS risk, vulnerability_state AS status
FROM scanner_findings JOIN assets USING (run_at, asset_uuid)
