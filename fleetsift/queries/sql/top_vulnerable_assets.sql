SELECT
    row_number() OVER (ORDER BY count(plugin_id) DESC, asset_uuid) AS position,
    asset_uuid, hostname, ip_address, operating_system,
    count(plugin_id) AS finding_count, avg(cvss) AS avg_cvss
FROM upsert_scanner_assets LEFT JOIN upsert_scanner_findings USING (asset_uuid)
GROUP BY asset_uuid, hostname, ip_address, operating_system
QUALIFY position <= 10
