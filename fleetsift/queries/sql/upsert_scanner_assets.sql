SELECT
    asset_uuid, coalesce(hostname[1], fqdn[1], 'Unknown Host') AS hostname, ipv4[1] AS ip_address,
    operating_system[1] AS operating_system, seen_at AS last_seen,
    min(run_at) OVER (PARTITION BY asset_uuid) AS created_at, run_at AS updated_at
FROM recent_scanner_assets
QUALIFY row_number() OVER (PARTITION BY asset_uuid ORDER BY run_at DESC, seq DESC) = 1
