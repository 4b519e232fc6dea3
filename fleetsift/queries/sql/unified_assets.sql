SELECT
    lower(trim(coalesce(endpoint_name, endpoint_hash, 'unknown'), ' ')) AS unified_asset_id,
    'Agent' AS source, endpoint_hash AS source_id, endpoint_name AS hostname, NULL AS ip_address,
    os_name AS operating_system, NULL AS last_seen,
    TIMESTAMP '2024-01-31' AS created_at, TIMESTAMP '2024-01-31' AS updated_at
FROM sync_endpoints
UNION ALL
SELECT
    lower(trim(coalesce(hostname, ip_address, 'unknown'), ' ')), 'Scanner', asset_uuid, hostname,
    ip_address, operating_system, last_seen, created_at, updated_at
FROM upsert_scanner_assets
