SELECT
    lower(trim(coalesce(hostname, ip_address, 'unknown'))) AS unified_asset_id,
    'Scanner' AS source, asset_uuid AS source_id, hostname, ip_address, operating_system,
    last_seen, created_at, updated_at
FROM {stored_scanner_assets}
UNION ALL
SELECT
    lower(trim(coalesce(endpoint_name, endpoint_hash, 'unknown'))),
    'Agent', endpoint_hash, endpoint_name, NULL, os_name,
    NULL, {now}, {now}
FROM {endpoints}
